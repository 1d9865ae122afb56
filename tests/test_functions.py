"""Column rules on hand-built values, including odd ones (padding, case, NULL)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.functions import (
    category_id,
    country_name,
    crm_gender,
    erp_gender,
    fold,
    int_mean,
    int_to_date,
    marital_status,
    month_diff,
    null_outside,
    percent,
    product_line,
    product_number,
    repair_price,
    repair_sales,
    replace_text,
    resolve_gender,
    strip_prefix,
    year_diff,
)


def values(spark, expr_fn, inputs, dtype="string"):
    df = spark.createDataFrame([(v,) for v in inputs], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_marital_status_ignores_case_and_trailing_but_not_leading_spaces(spark):
    got = values(spark, marital_status, ["M", "m", "S ", " M", "X", None])
    assert got == ["Married", "Married", "Single", "Unknown", "Unknown", "Unknown"]


def test_crm_gender(spark):
    got = values(spark, crm_gender, ["M", "f", " F", "Male", None])
    assert got == ["Male", "Female", "Unknown", "Unknown", "Unknown"]


def test_erp_gender_trims_and_nulls_unknown(spark):
    got = values(spark, erp_gender, [" male ", "F ", "", "other", None, "FEMALE"])
    assert got == ["Male", "Female", None, None, None, "Female"]


def test_product_line(spark):
    got = values(spark, product_line, ["M ", " r", "S", "t", "Z", None, ""])
    assert got == ["Mountain", "Road", "Other Sales", "Touring", None, None, None]


def test_country_name(spark):
    got = values(spark, country_name, ["DE", "de", "US", "USA ", "  ", None, " Peru ", " Germany", "España"])
    assert got == ["Germany", "Germany", "United States", "United States", "n/a", "n/a", "Peru", "Germany", "España"]


def test_split_product_key(spark):
    df = spark.createDataFrame([("AA-BB-XY-100",), ("AA-B",), (None,)], "k string")
    got = df.select(category_id("k"), product_number("k")).collect()
    assert [tuple(r) for r in got] == [("AA_BB", "XY-100"), ("AA_B", ""), (None, None)]


def test_resolve_gender(spark):
    df = spark.createDataFrame([("Male", "Female"), ("Unknown", "Female"), ("Unknown", None)], "c string, e string")
    assert [r[0] for r in df.select(resolve_gender("c", "e")).collect()] == ["Male", "Female", "n/a"]


def test_replace_and_strip_prefix(spark):
    assert values(spark, lambda c: replace_text(c, "-", ""), ["CU-0-1"]) == ["CU01"]
    got = values(spark, lambda c: strip_prefix(c, "NAS"), ["NASCU1", "nasCU1", "CU1", "NASNAS1", None])
    assert got == ["CU1", "CU1", "CU1", "NAS1", None]


def test_fold_keeps_leading_spaces(spark):
    assert values(spark, fold, ["ab ", " ab", None]) == ["AB", " AB", None]


def test_int_to_date(spark):
    got = values(spark, lambda c: int_to_date(c, "error"), [20240229, 0, 5489, 123456789, None], "int")
    assert got == [dt.date(2024, 2, 29), None, None, None, None]
    assert values(spark, lambda c: int_to_date(c, "null"), [20230230], "int") == [None]
    with pytest.raises(PySparkException):
        values(spark, lambda c: int_to_date(c, "error"), [20230230], "int")


def test_boundary_differences(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 31), dt.date(2021, 1, 1)), (dt.date(2000, 12, 31), dt.date(2001, 1, 1))], "a date, b date")
    got = df.select(month_diff("a", "b"), year_diff("a", "b")).collect()
    assert [tuple(r) for r in got] == [(12, 1), (1, 1)]


def test_null_outside_keeps_both_bounds(spark):
    days = [dt.date(1900, 1, 1), dt.date(2025, 1, 1), dt.date(1899, 12, 31), dt.date(2025, 1, 2), None]
    got = values(spark, lambda c: null_outside(c, F.lit(dt.date(1900, 1, 1)), F.lit(dt.date(2025, 1, 1))), days, "date")
    assert got == [dt.date(1900, 1, 1), dt.date(2025, 1, 1), None, None, None]


@pytest.mark.parametrize(
    "vals, expected", [([1, 2], 1), ([-1, -2], -1), ([4, None], 4), ([None], None), ([-7, 0], -3)]
)
def test_int_mean_truncates_toward_zero(spark, vals, expected):
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    assert df.agg(int_mean("v")).first()[0] == expected


def test_percent_rounds_half_away_from_zero(spark):
    rows = [(1, 8), (-1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (None, 5), (5, None), (1, 200000)]
    df = spark.createDataFrame(rows, "p long, t long")
    got = [r[0] for r in df.select(percent("p", "t")).collect()]
    assert got == [12.5, -12.5, 33.33, 66.67, 0.0, None, None, None, 0.0]
    half = spark.createDataFrame([(1, 800), (-1, 800), (3, 40000), (1, 40000)], "p long, t long")
    assert [r[0] for r in half.select(percent("p", "t")).collect()] == [0.13, -0.13, 0.01, 0.0]


# (sales, quantity, price) -> (repaired sales, repaired price); raw values only feed both repairs.
REPAIRS = [
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((0, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)),
    ((25, 2, None), (25, 12)),
    ((20, 2, -10), (20, 10)),
    ((50, 2, -10), (20, 25)),
    ((None, 2, -10), (20, None)),
    ((20, 2, 0), (0, 10)),
    ((-7, 2, None), (None, -3)),
    ((20, 0, None), (20, None)),
    ((20, 0, 10), (0, 10)),
    ((20, None, 10), (20, 10)),
    ((None, 2, None), (None, None)),
    ((20, -2, 10), (-20, 10)),
]


def test_sales_and_price_repairs(spark):
    df = spark.createDataFrame([r[0] for r in REPAIRS], "s int, q int, p int")
    got = df.select(repair_sales("s", "q", "p"), repair_price("s", "q", "p")).collect()
    assert [tuple(r) for r in got] == [r[1] for r in REPAIRS]
