"""Predictions from purchase history: who will buy soon, and what."""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import date_literal
from starmart.session import checkpoint_root

HORIZON = 3
# Months before the cutoff at which histories are learned from: a year, so that every season counts.
LESSONS = (3, 6, 9, 12)
FEATURES = ["orders", "recent_orders", "orders_last_year", "months_since_last", "months_since_first"]


def _window(since: Column, months: int) -> Column:
    """Whether an order falls into the ``months`` from ``since`` on (before it, if negative)."""
    edges = sorted([(months, F.add_months(since, months)), (0, since)], key=lambda e: e[0])
    return (F.col("order_date") >= edges[0][1]) & (F.col("order_date") < edges[1][1])


def _histories(orders: DataFrame, at: Column) -> DataFrame:
    """Per customer known before ``at``: features of the orders before it, and whether one follows within the horizon."""
    before = F.col("order_date") < at
    count = lambda held: F.log1p(F.count_if(held))
    months = lambda pick: F.months_between(at, pick(F.when(before, F.col("order_date"))))
    found = orders.groupBy("customer_id").agg(
        count(before).alias("orders"),
        count(_window(at, -HORIZON)).alias("recent_orders"),
        count(_window(at, -12)).alias("orders_last_year"),
        F.log1p(months(F.max)).alias("months_since_last"),
        F.log1p(months(F.min)).alias("months_since_first"),
        (F.count_if(_window(at, HORIZON)) > 0).alias("bought"),
    )
    return found.where("orders > 0")


def purchase_likelihood(sales: DataFrame, cutoff: _dt.date = _dt.date(2024, 10, 1)) -> DataFrame:
    """How likely each customer is to buy within three months from ``cutoff`` on, and whether they did.

    ``sales`` are cleaned sales lines. A logistic regression learns from the
    customers known at the start of each of the last four quarters before ``cutoff`` who of them bought
    within it, and is then applied to all histories up to ``cutoff``; later lines change no
    probability. If nobody or everybody bought in the quarters learned from, or no one was known before
    them, all get the share of buyers with one buyer and one other added.
    """
    checkpoint_root(sales.sparkSession)
    lines = sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
    columns = [F.col("sls_cust_id").cast("long").alias("customer_id"), F.col("sls_ord_num").alias("order_number")]
    orders = lines.select(*columns, F.col("sls_order_dt").alias("order_date")).distinct()
    at = date_literal(cutoff)
    earlier = orders.where(F.col("order_date") < at)
    lessons = [_histories(earlier, F.add_months(at, -months)) for months in LESSONS]
    past = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(functools.reduce(DataFrame.unionByName, lessons))
    past = past.select("features", F.col("bought").cast("double").alias("label")).checkpoint()
    seen, buyers = past.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    now = _histories(orders, at)
    if buyers in (0, seen):
        probability = F.lit((buyers + 1) / (seen + 2))
    else:
        model = LogisticRegression(regParam=0.01).fit(past)
        # As an expression, so that nothing but the weights travels to the tasks.
        weighed = [F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients, strict=True)]
        probability = 1 / (1 + F.exp(-sum(weighed, F.lit(float(model.intercept)))))
    return now.select("customer_id", probability.alias("probability"), "bought")
