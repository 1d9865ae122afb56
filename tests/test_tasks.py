"""Reports on many narrow rows deal them to tasks by their number."""

from __future__ import annotations

import datetime as dt
import re
from types import SimpleNamespace

import pytest

from starmart.operators import deal_rows, tasks
from starmart.plans import behaviour, quality, reports
from starmart.plans.gold import Star
from starmart.plans.similar import similar_customers
from starmart.schemas import BRONZE, GOLD

ROWS = 120


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 2)


@pytest.fixture(scope="module")
def star(spark):
    """Two lines a month for each of three customers, one of them unknown, and two products in one category."""
    lines = [
        {"order_number": f"o{i // 2}", "product_key": i % 3, "customer_key": i % 3, "order_date": dt.date(2024, 1 + i // 10, 1), "sales_amount": 1, "quantity": 1}
        for i in range(ROWS)
    ]
    make = lambda name, rows: spark.createDataFrame([tuple(r.get(c) for c in GOLD[name].names) for r in rows], GOLD[name])
    products = [{"product_key": k, "product_number": f"p{k}", "category": c, "subcategory": c} for k, c in ((0, "Bikes"), (1, "bikes "))]
    customers = [{"customer_key": k, "customer_id": k} for k in (0, 1)]
    return Star.stored(make("dim_customers", customers), make("dim_products", products), make("fact_sales", lines))


def dealt(df) -> set[int]:
    return {int(n) for n in re.findall(r"hashpartitioning\([^\n]*?, (\d+)\), REPARTITION_BY_NUM", plan_of(df))}


def test_rows_of_a_key_stay_together_in_small_tasks(spark, small_tasks):
    parts = deal_rows(spark.range(ROWS).selectExpr("id % 40 AS k"), ROWS, "k").rdd.glom().map(lambda rows: {r.k for r in rows}).collect()
    assert len(parts) == ROWS // 2 and sum(map(len, parts)) == 40


def test_cohorts_deal_customers_by_the_number_of_lines(star, small_tasks):
    found = reports.cohort_retention(star)
    assert dealt(found) == {ROWS // 2}
    assert [tuple(r) for r in found.collect()] == [(dt.date(2024, 1, 1), m, 2, 2) for m in range(12)]


def test_repeat_purchases_deal_customers_by_the_number_of_lines(star, small_tasks):
    found = reports.repeat_purchase_rate(star)
    assert dealt(found) == {ROWS // 2}
    assert [(r.buyers, r.repeat_buyers) for r in found.collect()] == [(2, 2)] * 11 + [(2, 0)]


def test_category_months_deal_orders_by_the_number_of_lines(star, small_tasks):
    found = reports.monthly_category_sales(star)
    assert dealt(found) == {ROWS // 2}
    january = [tuple(r)[1:] for r in found.collect()[:2]]
    assert january == [(None, 3, 3, 3), ("Bikes", 7, 7, 5)]


def test_unmatched_customers_are_dealt_by_the_number_of_lines(star, small_tasks):
    found = quality.unmatched_keys(star)
    assert dealt(found) == {ROWS // 2}
    assert sorted((r.key_type, r.key_value, r.line_count) for r in found.collect()) == [("customer", "2", 40), ("product", "2", 40)]


def test_repeated_lines_are_dealt_by_their_number(spark, small_tasks):
    schema = BRONZE["crm_sales_details"]
    line = {"sls_ord_num": "o", "sls_sales": 6, "sls_quantity": 2, "sls_price": 3}
    rows = [tuple((line | {"sls_cust_id": i // 2 if i < 4 else i}).get(c) for c in schema.names) for i in range(ROWS)]
    found = quality.repeated_sales_lines(SimpleNamespace(sales_details=spark.createDataFrame(rows, schema)))
    assert dealt(found) == {ROWS // 2}
    assert sorted((r.sls_cust_id, r.copies, r.extra_sales) for r in found.collect()) == [(0, 2, 6), (1, 2, 6)]


def test_name_parts_are_compared_without_holding_them_to_drop_repeats(spark):
    # Made-up names that repeat their parts.
    people = [(1, "ananananan", dt.date(1990, 1, 1)), (2, "anananana", dt.date(1990, 1, 1)), (3, "ananan", dt.date(1990, 1, 1))]
    found = similar_customers(spark.createDataFrame(people, "customer_id bigint, name string, birth_date date"))
    assert not re.search(r"HashAggregate\(keys=\[[^\]]*\btext#", plan_of(found))
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1)]


def test_purchase_sequences_deal_buyers_by_the_number_of_lines(star, monkeypatch):
    dealt_by = []

    def deal(df, rows, *keys):
        dealt_by.append((df.columns, rows, keys))
        return deal_rows(df, rows, *keys)

    monkeypatch.setattr(behaviour, "deal_rows", deal)
    found = behaviour.purchase_sequences(star)
    assert dealt_by == [(["customer_ref", "item", "spelling", "order_date"], ROWS, ("customer_ref",))]
    assert {tuple(r) for r in found.collect()} == {("Bikes", "Bikes", None, 2, 1.0), ("Bikes", "Bikes", "Bikes", 2, 1.0)}
