"""Return curves, unusual days, range sketches, table changes and similar names on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from starmart import queries
from starmart.plans.behaviour import repurchase_curve, sales_anomalies
from starmart.plans.changes import ChangesIncomplete, apply_changes, compare_rows, table_changes
from starmart.plans.similar import similar_customers
from starmart.plans.sketches import customers_by_month_range
from starmart.sources.warehouse import Warehouse

SALES = "sls_cust_id bigint, sls_order_dt date, sls_sales int"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def test_customers_who_have_not_returned_count_while_observed(spark):
    # Waiting times: 1 returns after 2 days, 2 after 4; 3 is observed for 3 days, 4 for 10.
    bought = [(1, 0), (1, 0), (1, 2), (1, 9), (2, 1), (2, 5), (3, 7), (4, 0), (5, 10), (None, 3), (1, None)]
    rows = [(who, None if n is None else day(n), 1) for who, n in bought]
    got = [tuple(r) for r in repurchase_curve(spark.createDataFrame(rows, SALES)).collect()]
    assert got == [(2, 4, 1, pytest.approx(3 / 4)), (4, 2, 1, pytest.approx(3 / 8))]
    assert repurchase_curve(spark.createDataFrame([], SALES)).collect() == []


def test_only_planted_days_stand_out(spark):
    rows = [(1, day(n), 100 * (1 + n % 7) + n % 5) for n in range(140)]
    rows[50] = (1, day(50), 5000)
    del rows[90]
    frame = spark.createDataFrame(rows, SALES)
    assert {r.order_date: r.total_sales for r in sales_anomalies(frame).collect()} == {day(50): 5000, day(90): 0}
    tenfold = frame.selectExpr("sls_cust_id", "sls_order_dt", "sls_sales * 10 AS sls_sales")
    assert {r.order_date for r in sales_anomalies(tenfold).collect()} == {day(50), day(90)}
    assert sales_anomalies(spark.createDataFrame(rows[:1], SALES)).collect() == []


def test_every_range_of_months_is_within_five_percent(spark, sf_medium, tmp_path):
    got = {(r.from_month, r.to_month): r.approx_customers for r in queries.customer_sketches(spark, sf_medium, str(tmp_path / "w")).collect()}
    buyers: dict[dt.date, set] = {}
    for r in queries.silver_sales(spark, sf_medium).where("sls_order_dt IS NOT NULL").select("sls_order_dt", "sls_cust_id").distinct().collect():
        buyers.setdefault(r.sls_order_dt.replace(day=1), set()).add(r.sls_cust_id)
    months = sorted(buyers)
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), estimate in got.items():
        exact = len(set().union(*(buyers[m] for m in months if first <= m <= last)) - {None})
        assert abs(estimate - exact) <= 0.05 * exact


def test_months_without_known_buyers_have_none(spark, tmp_path):
    from starmart.plans.sketches import TABLE, store_monthly_sketches

    warehouse = Warehouse(spark, str(tmp_path / "w"))
    store_monthly_sketches(warehouse, spark.createDataFrame([(None, day(0), 1), (7, day(70), 1), (7, day(71), 1)], SALES))
    got = {(r.from_month, r.to_month): r.approx_customers for r in customers_by_month_range(warehouse.read("gold", TABLE)).collect()}
    assert got == {(day(0), day(0)): 0, (day(0), dt.date(2024, 3, 1)): 1, (dt.date(2024, 3, 1), dt.date(2024, 3, 1)): 1}


def test_changes_turn_the_old_version_into_the_new_one(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    old = spark.createDataFrame([(1, "a", 1), (2, None, 2), (3, "c", None), (4, "d ", 4)], "id int, change string, row int")
    new = spark.createDataFrame([(1, "a", 1), (2, "b", 3), (4, "d", 4), (5, None, None)], "id int, change string, row int")
    warehouse.overwrite("silver", "things", old)
    before = warehouse.state()
    warehouse.overwrite("silver", "things", new)
    after = warehouse.state()
    changes = table_changes(warehouse, "silver", "things", "id", before, after)
    assert {tuple(r)[:3] for r in changes.collect()} == {
        (2, "update", "change,row"), (3, "delete", None), (4, "update", "change"), (5, "insert", None)
    }
    assert sorted(apply_changes(old, changes, "id").collect()) == sorted(new.collect())
    back = {r.id: r.change for r in compare_rows(new, old, "id").collect()}
    assert back == {2: "update", 3: "insert", 4: "update", 5: "delete"}
    assert table_changes(warehouse, "silver", "things", "id", after, after).count() == 0


def test_repeated_keys_are_refused(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    warehouse.overwrite("silver", "things", spark.createDataFrame([(1, "a")], "id int, v string"))
    before = warehouse.state()
    warehouse.overwrite("silver", "things", spark.createDataFrame([(1, "a"), (1, "b")], "id int, v string"))
    with pytest.raises(ChangesIncomplete):
        table_changes(warehouse, "silver", "things", "id", before, warehouse.state())


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    # Made-up names of few letters, so that many are close; short and empty ones included.
    pick = random.Random(5)
    names = ["".join(pick.choice("aBé ") for _ in range(pick.randrange(0, 9))) for _ in range(150)]
    people = [(i, name, day(i % 2)) for i, name in enumerate(names)] + [(3, names[3], day(0)), (900, None, day(0)), (901, "ab", None)]
    got = sorted(tuple(r) for r in similar_customers(spark.createDataFrame(people, "customer_id bigint, name string, birth_date date")).collect())
    held = sorted({p for p in people if p[1] is not None and p[2] is not None})
    want = {(a[0], b[0], edits(a[1].lower(), b[1].lower())) for a, b in itertools.combinations(held, 2) if a[2] == b[2] and a[0] != b[0]}
    assert got == sorted(w for w in want if w[2] <= 2)
