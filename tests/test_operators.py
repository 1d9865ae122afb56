"""Reusable operators against brute force on shuffled, multi-partition inputs with ties and NULLs."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import assign_ordered_keys, assign_scan_keys, keep_latest, stack_measures


def test_ordered_keys_equal_a_global_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, *range(40)]), rng.randint(0, 5), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, id int").repartition(13)
    order = [F.col("a").asc_nulls_first(), F.col("b").desc(), F.col("id")]
    got = {r["id"]: r["k"] for r in assign_ordered_keys(df, "k", order).collect()}
    want = {r["id"]: r["k"] for r in df.withColumn("k", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_scan_keys_are_exactly_one_to_n(spark):
    df = spark.range(0, 5000, 1, 9).withColumn("v", F.col("id") % 7)
    keys = sorted(r["k"] for r in assign_scan_keys(df, "k").collect())
    assert keys == list(range(1, 5001))


def test_keep_latest_prefers_dates_and_breaks_ties_deterministically(spark):
    rows = [
        (1, "2020-01-01", "a"),
        (1, "2021-01-01", "b"),
        (1, None, "z"),
        (2, None, "x"),
        (2, None, "y"),
        (3, "2020-05-05", "m"),
        (3, "2020-05-05", "n"),
    ]
    df = spark.createDataFrame(rows, "k int, d string, v string").withColumn("d", F.to_date("d")).repartition(3)
    got = {r["k"]: r["v"] for r in keep_latest(df, ["k"], "d").collect()}
    assert got == {1: "b", 2: "y", 3: "n"}


def test_stack_measures(spark):
    a = spark.createDataFrame([(1, 2)], "x long, y long")
    b = spark.createDataFrame([(None,)], "z long")
    got = [tuple(r) for r in stack_measures([a, b], "name", "value").collect()]
    assert got == [("x", 1), ("y", 2), ("z", None)]


def test_counted_keys_equal_sorted_keys_for_picked_rows(spark):
    from starmart.operators import dense_keys_of

    rng = random.Random(5)
    rows = [(rng.choice([None, *range(6)]), rng.choice([None, "a", "b", "c"]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, id int").repartition(4)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("id").asc_nulls_first()]
    keyed = {r["id"]: r["k"] for r in assign_ordered_keys(df, "k", order).collect()}
    picked = rng.sample(rows, 25)
    got = dense_keys_of(df, ["a", "b", "id"], picked)
    assert got == [keyed[p[2]] for p in picked]
