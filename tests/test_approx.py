"""Approximate, sampled and learned reports, each checked against an exact brute-force answer."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from starmart import queries
from starmart.plans import approx, reports


def test_approx_monthly_customers_within_five_percent(spark, sf_medium):
    star = queries.star(spark, sf_medium)
    exact = {r["order_date"]: r for r in reports.monthly_sales(star).collect()}
    got = {r["order_date"]: r for r in approx.approx_monthly_customers(star).collect()}
    assert set(got) == set(exact)
    for month, row in got.items():
        want = exact[month]["total_customers"]
        assert row["total_sales"] == exact[month]["total_sales"]
        if want == 0:
            assert row["approx_customers"] == 0
        else:
            assert abs(row["approx_customers"] - want) <= 0.05 * want


def test_approx_sales_quantiles_rank_tolerance(spark, sf_medium):
    star = queries.star(spark, sf_medium)
    got = {r["category"]: r for r in approx.approx_sales_quantiles(star).collect()}
    lines = star.lines.where(F.col("sales_amount").isNotNull()).join(
        star.product_attrs().select("product_ref", "category"), "product_ref", "left"
    )
    groups: dict = {}
    for r in lines.select("category", "sales_amount").collect():
        groups.setdefault(r["category"], []).append(r["sales_amount"])
    assert set(got) == set(groups)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cat]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            lo_rank = values.index(got[cat][col]) + 1
            hi_rank = n - values[::-1].index(got[cat][col])
            assert lo_rank - slack <= target <= hi_rank + slack


def test_frequent_products_are_exactly_the_heavy_hitters(spark, sf_small):
    star = queries.star(spark, sf_small)
    counts = {r[0]: r[1] for r in star.lines.groupBy("product_ref").count().collect()}
    total = sum(counts.values())
    want = {k: v for k, v in counts.items() if v >= 0.01 * total}
    got = {r["product_number"]: r["approx_lines"] for r in approx.approx_frequent_products(star).collect()}
    assert got == want


def test_stratified_sample_is_repeatable_and_near_one_percent(spark, sf_medium):
    star = queries.star(spark, sf_medium)
    first = approx.stratified_sales_sample(queries.extracts(spark, sf_medium), 0.01, seed=7)
    rows = sorted(map(repr, first.collect()))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        again = approx.stratified_sales_sample(queries.extracts(spark, sf_medium), 0.01, seed=7)
        assert sorted(map(repr, again.collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    sizes = {r["category"]: r["count"] for r in first.groupBy("category").count().collect()}
    per_category = {
        r["category"]: r["count"]
        for r in star.lines.join(star.product_attrs().select("product_ref", "category"), "product_ref", "left")
        .groupBy("category")
        .count()
        .collect()
    }
    for cat, n in per_category.items():
        assert abs(sizes.get(cat, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.0099) + 1


def test_spend_clusters_are_a_fixed_point(spark, sf_small):
    rows = approx.customer_spend_clusters(queries.star(spark, sf_small), k=4).collect()
    pts = np.array([(r["x"], r["y"]) for r in rows])
    labels = np.array([r["cluster"] for r in rows])
    cents = {r["cluster"]: (r["cx"], r["cy"]) for r in rows}
    assert sorted(cents) == [0, 1, 2, 3]
    for c, (cx, cy) in cents.items():
        members = pts[labels == c]
        assert np.allclose(members.mean(axis=0), (cx, cy), atol=1e-9)
    centroid_array = np.array([cents[c] for c in sorted(cents)])
    dist = ((pts[:, None, :] - centroid_array[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(pts)), labels]
    assert np.all(own <= dist.min(axis=1) + 1e-9)


def test_forecast_matches_least_squares(spark, sf_small):
    star = queries.star(spark, sf_small)
    months = reports.monthly_sales(star).collect()
    first = months[0]["order_date"]
    t = np.array([(m["order_date"].year - first.year) * 12 + m["order_date"].month - first.month for m in months], float)
    y = np.array([m["total_sales"] for m in months], float)
    b, a = np.polyfit(t, y, 1)
    got = approx.monthly_sales_forecast(star).collect()
    assert len(got) == 6
    for h, row in enumerate(got, start=1):
        assert math.isclose(row["predicted_sales"], a + b * (t[-1] + h), rel_tol=1e-9)
    last = months[-1]["order_date"]
    assert got[0]["forecast_month"].month == last.month % 12 + 1
