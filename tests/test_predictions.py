"""Purchase likelihood and recommendations, on sample data and on made-up customers with known tastes."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starmart import queries
from starmart.plans.predictions import purchase_likelihood
from starmart.schemas import SILVER

CUTOFF = dt.date(2024, 10, 1)


def ranking_quality(rows):
    """Share of pairs of a buyer and a non-buyer in which the buyer ranks higher; ties count half."""
    yes, no = ([score for score, bought in rows if bought is b] for b in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_likelihood_is_near_the_truth_and_blind_to_later_lines(spark, sf_small):
    # A session that observed a query before holds state that cannot travel to tasks.
    spark.range(1).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    sales = queries.silver_sales(spark, sf_small)
    rows = purchase_likelihood(sales, CUTOFF).collect()
    before = F.col("sls_order_dt") < F.lit(CUTOFF)
    orders = dict(sales.where(before & F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").agg(F.count_distinct("sls_ord_num")).collect())
    assert {r["customer_id"] for r in rows} == set(orders)
    buyers = {r[0] for r in sales.where(~before & (F.col("sls_order_dt") < "2025-01-01")).select("sls_cust_id").collect()}
    assert all(r["bought"] == (r["customer_id"] in buyers) for r in rows)
    assert abs(sum(r["probability"] - r["bought"] for r in rows)) / len(rows) < 0.1
    mine = ranking_quality([(r["probability"], r["bought"]) for r in rows])
    assert mine > ranking_quality([(orders[r["customer_id"]], r["bought"]) for r in rows]) - 0.03
    blind = {r["customer_id"]: r["probability"] for r in purchase_likelihood(sales.where(before), CUTOFF).collect()}
    assert blind == pytest.approx({r["customer_id"]: r["probability"] for r in rows}, abs=1e-6)


def test_likelihood_without_history(spark):
    rows = [("SO1", "P", 1, dt.date(2024, 9, 30)), ("SO2", "P", 2, dt.date(2024, 10, 1))]
    sales = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date")
    assert [tuple(r) for r in purchase_likelihood(sales, CUTOFF).collect()] == [(1, 0.5, False)]
    assert purchase_likelihood(spark.createDataFrame([], SILVER["crm_sales_details"]), CUTOFF).count() == 0
