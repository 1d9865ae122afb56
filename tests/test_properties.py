"""Property tests: column rules agree with plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions import fold, int_mean, int_to_date, month_diff, percent, repair_price, repair_sales

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_date(v):
    if v is None or not 10_000_000 <= v <= 99_999_999:
        return None
    try:
        return dt.date(v // 10000, v // 100 % 100, v % 100)
    except ValueError:
        return None


def python_repair(s, q, p):
    amount = None if q is None or p is None else q * abs(p)
    inconsistent = s is not None and amount is not None and s != amount
    sales = amount if (s is None or s <= 0 or inconsistent) else s
    if p is None or p <= 0:
        price = None if (s is None or q is None or q == 0) else int(s / q)
    else:
        price = p
    return sales, price


ints = st.one_of(st.none(), st.integers(-10_000, 100_000_000), st.integers(19_000_101, 20_301_231))
small = st.one_of(st.none(), st.integers(-50, 50))


@SETTINGS
@given(st.lists(ints, min_size=1, max_size=300))
def test_int_to_date_matches_the_calendar(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(int_to_date("v", "null")).collect()]
    assert got == [python_date(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(small, small, small), min_size=1, max_size=300))
def test_repairs_match_the_rules(spark, rows):
    df = spark.createDataFrame(rows, "s int, q int, p int")
    got = [tuple(r) for r in df.select(repair_sales("s", "q", "p"), repair_price("s", "q", "p")).collect()]
    assert got == [python_repair(*r) for r in rows]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=200))
def test_int_mean_truncates_toward_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    present = [v for v in values if v is not None]
    total = sum(present)
    want = (abs(total) // len(present)) * (1 if total >= 0 else -1) if present else None
    assert df.agg(int_mean("v")).first()[0] == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**9, 10**9)), min_size=1, max_size=200))
def test_percent_is_exact_half_away_from_zero(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal

    df = spark.createDataFrame(pairs, "p long, t long")
    got = [r[0] for r in df.select(percent("p", "t")).collect()]
    want = [
        None if t == 0 else float((Decimal(p) * 100 / Decimal(t)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        for p, t in pairs
    ]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.dates(), st.dates()), min_size=1, max_size=100))
def test_month_boundaries(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(month_diff("a", "b")).collect()]
    assert got == [(b.year - a.year) * 12 + b.month - a.month for a, b in pairs]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aAbB é\t", max_size=6)), min_size=1, max_size=100))
def test_fold_ignores_case_and_trailing_spaces_only(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(fold("v")).collect()]
    assert got == [None if v is None else v.rstrip(" ").upper() for v in values]
    assert df.where(F.col("v").isNull()).count() == sum(v is None for v in values)
