"""Extracts written as CSV and loaded again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import loads
from starmart.schemas import BRONZE, EXTRACTS
from starmart.sources.extracts import Extracts, write_csv_extracts
from starmart.sources.warehouse import Warehouse


def test_values_come_back_unchanged(spark, sf_small, tmp_path):
    """Texts made up to upset a CSV reader, among all real rows of the other extracts."""
    odd = ["a,b", 'say "hi"', '"', '""', "\n", "two\nlines", "\r", "cr\r\nlf", " outer ", "  ", "\\", '\\"', "#", "é漢🙂", "'", "NULL", "null", "x" * 50, "\t", ",", "", None]
    frames = Extracts.read(spark, sf_small).by_name()
    frames["erp_px_cat_g1v2"] = spark.createDataFrame([(a, b, a, b) for a, b in zip(odd, odd[::-1])] * 2, BRONZE["erp_px_cat_g1v2"])
    at = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    more = spark.createDataFrame([(1, "K", None, None, None, at, None)], BRONZE["crm_prd_info"])
    frames["crm_prd_info"] = frames["crm_prd_info"].unionByName(more)
    write_csv_extracts(frames, str(tmp_path), rows_per_file=100)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    counts = {r["table_name"]: r for r in loads.load_bronze_csv(warehouse, str(tmp_path)).collect()}
    for name in EXTRACTS:
        want = frames[name].select([F.nullif(c, F.lit("")).alias(c) if t == "string" else c for c, t in frames[name].dtypes])
        want = [tuple(r) for r in want.collect()]
        assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in warehouse.read("bronze", name).collect()), name
        nulls = sum(v is None for row in want for v in row)
        assert tuple(counts[name]) == (name, len(want), 0, nulls)


def test_bad_rows_go_aside(spark, sf_small, tmp_path):
    """Made-up rows whose values do not fit the declared type or width."""
    frames = Extracts.read(spark, sf_small).by_name()
    bad = spark.createDataFrame([("12x", "CU1"), ("13", "two\n" + "é" * 47)], "cst_id string, cst_key string")
    customers = frames["crm_cust_info"].withColumn("cst_id", F.col("cst_id").cast("string"))
    frames["crm_cust_info"] = customers.unionByName(bad, allowMissingColumns=True)
    write_csv_extracts(frames, str(tmp_path / "few"))
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    counts = {r["table_name"]: r for r in loads.load_bronze_csv(warehouse, str(tmp_path / "few")).collect()}
    assert counts["crm_cust_info"]["row_count"] == customers.count()
    assert counts["crm_cust_info"]["rows_set_aside"] == 2
    before = warehouse.current("bronze")["crm_cust_info"]
    frames["crm_cust_info"] = customers.unionByName(spark.createDataFrame([bad.first()] * 11, bad.schema), allowMissingColumns=True)
    write_csv_extracts(frames, str(tmp_path / "many"))
    with pytest.raises(loads.LoadRejected, match="11 rows"):
        loads.load_bronze_csv(warehouse, str(tmp_path / "many"))
    assert warehouse.current("bronze")["crm_cust_info"] == before
