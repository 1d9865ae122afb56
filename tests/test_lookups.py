"""Lookups of dimension rows that are too many for a broadcast."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from starmart.plans import reports
from starmart.plans.gold import KEY_MAP_ROW_BYTES, Star, look_up
from starmart.schemas import GOLD

THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def threshold(spark):
    before = spark.conf.get(THRESHOLD)
    yield lambda size: spark.conf.set(THRESHOLD, str(size))
    spark.conf.set(THRESHOLD, before)


@pytest.fixture(scope="module")
def star(spark):
    make = lambda name, rows: spark.createDataFrame([tuple(r.get(c) for c in GOLD[name].names) for r in rows], GOLD[name])
    lines = [{"order_number": f"o{i}", "product_key": i % 3, "customer_key": i % 4, "order_date": dt.date(2024, 1, 1)} for i in range(12)]
    products = [{"product_key": k, "product_number": f"p{k}", "category": "Bikes"} for k in (0, 1)]
    customers = [{"customer_key": k, "customer_id": k + 10} for k in (0, 1, 2)]
    return Star.stored(make("dim_customers", customers), make("dim_products", products), make("fact_sales", lines))


def joins(df) -> list[str]:
    """The left joins' keys, the last join first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"SortMergeJoin \[(\w+?)#\d+L?\], \[\w+#\d+L?\], LeftOuter", plan)


def test_only_lines_of_rare_products_are_shuffled(spark, threshold):
    named = ["a"] * 9 + ["b"] * 5 + ["twice"] * 3 + ["c", "d", "nowhere", None, None]
    lines = spark.createDataFrame(list(enumerate(named)), "line int, name string")
    dimension = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("twice", 4), ("twice", 5), ("unsold", 6), (None, 7)], "known string, number int")
    want = sorted(lines.join(dimension, F.col("name") == F.col("known"), "left").collect(), key=str)
    for rows in (1, 2, 3, 5):
        threshold(rows * KEY_MAP_ROW_BYTES)
        found = look_up(lines, F.col("name"), dimension, "known", 7, lines)
        assert sorted(found.collect(), key=str) == want
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "Union" in plan and "LeftAnti" in plan


def test_lines_get_their_products_before_their_customers(star, threshold):
    threshold(-1)
    detail = reports.sales_detail(star)
    assert joins(detail) == ["customer_ref", "product_ref"] or joins(detail) == ["customer_key", "product_key"]
    assert sorted((r.order_number, r.product_number, r.customer_id) for r in detail.collect()) == sorted(
        (f"o{i}", (f"p{i % 3}" if i % 3 < 2 else None), (i % 4 + 10 if i % 4 < 3 else None)) for i in range(12)
    )
