"""Physical plans: no Python UDFs, no Cartesian products, pruned scans, partial aggregation."""

from __future__ import annotations

import contextlib
import io

import pytest

from starmart import queries

REPORTS = [
    "category_share",
    "country_share",
    "customer_segments",
    "monthly_sales",
    "key_metrics",
    "top_products",
    "sales_detail",
    "quality_report",
    "approx_sales_quantiles",
    "cohort_retention",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_plans_stay_in_the_jvm_and_never_pair_every_row(spark, sf_small, name):
    plan = plan_text(getattr(queries, name)(spark, sf_small))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_category_share_prunes_the_sales_scan_and_aggregates_before_joining(spark, sf_small):
    plan = plan_text(queries.category_share(spark, sf_small))
    sales_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "sls_" in line]
    assert sales_scans
    for line in sales_scans:
        schema = line.split("ReadSchema:")[1]
        assert "sls_ord_num" not in schema and "sls_cust_id" not in schema and "sls_order_dt" not in schema
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("country_share", "bdate"),
        ("items_by_country", "bdate"),
        ("distinct_countries", "bdate"),
        ("customers_by_country", "bdate"),
        ("yearly_country_sales", "bdate"),
        ("country_category_rollup", "bdate"),
        ("customer_age_range", "cntry"),
        ("distinct_marital_statuses", "cid"),
    ],
)
def test_customer_reports_scan_only_the_lookups_they_show(spark, sf_small, name, unread):
    plan = plan_text(getattr(queries, name)(spark, sf_small))
    assert not [line for line in plan.splitlines() if "ReadSchema" in line and f"{unread}:" in line]


def test_order_date_range_reads_one_sales_column(spark, sf_small):
    plan = plan_text(queries.order_date_range(spark, sf_small))
    schemas = [line.split("ReadSchema:")[1].strip() for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas == ["struct<sls_order_dt:int>"]
