"""Approximate, sampled and learned analyses of the sales star.

These trade exactness for cost at very large scale (sketches, sampling) or
learn structure from the data (spend clusters, a sales trend). All run as
Spark aggregations; the driver only ever holds a bounded handful of numbers
(at most ``k`` centroids).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import fold, long_sum, month_diff, period_start
from starmart.plans.gold import Star
from starmart.session import checkpoint_root
from starmart.sources.extracts import Extracts

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01


def approx_monthly_customers(star: Star, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month with dated sales: an HLL++ estimate of distinct known customers and exact sales.

    Lines are summed per customer and month before customers are looked up,
    so neither a hot customer nor lines without one are shuffled line by line.
    """
    known = star.customer_ids().select("customer_ref", F.lit(True).alias("_known"))
    dated = star.lines.where(F.col("order_date").isNotNull())
    per = dated.groupBy("customer_ref", period_start("order_date", "month").alias("order_date")).agg(
        long_sum("sales_amount").alias("sales")
    )
    g = per.join(known, "customer_ref", "left").groupBy("order_date").agg(
        F.approx_count_distinct(F.when(F.col("_known"), F.col("customer_ref")), rsd).cast("long").alias(
            "approx_customers"
        ),
        F.sum("sales").alias("total_sales"),
    )
    return g.orderBy("order_date")


def approx_sales_quantiles(star: Star, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile line amount per product category.

    Computed from a histogram rather than from raw lines: lines are counted
    per (product, amount) with map-side combining, categories are attached
    to that histogram, and each quantile is the smallest amount whose
    cumulative count reaches ceil(q * n). The result is exact (well within
    the allowed rank error), and only one row per distinct product and
    amount is shuffled or joined, so a hot product never lands in one task.
    """
    hist = (
        star.lines.where(F.col("sales_amount").isNotNull())
        .groupBy("product_ref", "sales_amount")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(star.product_attrs().select("product_ref", "category"), "product_ref", "left")
        .groupBy(fold("category").alias("_g"), "sales_amount")
        .agg(F.min("category").alias("category"), F.sum("n").alias("n"))
    )
    by_cat = Window.partitionBy("_g")
    upto = by_cat.orderBy("sales_amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("n").over(upto)).withColumn("_total", F.sum("n").over(by_cat))
    names = [f"p{round(q * 100)}" for q in quantiles]
    picks = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") * F.lit(q)), F.col("sales_amount"))).alias(name)
        for q, name in zip(quantiles, names, strict=True)
    ]
    out = hist.groupBy("_g").agg(F.min("category").alias("category"), F.max("_total").alias("lines"), *picks)
    return out.select("category", "lines", *names).orderBy(F.col("category").asc_nulls_first())


def approx_frequent_products(star: Star, share: float = 0.01) -> DataFrame:
    """Product numbers (upper-cased, trailing spaces removed) on at least ``share`` of all lines.

    Counts are exact: the count per product is combined map-side, so its
    cost is one pass plus a shuffle of one row per product and task.
    """
    counts = star.lines.groupBy(F.col("product_ref").alias("product_number")).agg(
        F.count(F.lit(1)).alias("approx_lines")
    )
    total = counts.agg(F.sum("approx_lines").alias("_n"))
    out = counts.join(F.broadcast(total)).where(F.col("approx_lines") >= F.col("_n") * share)
    return out.drop("_n").orderBy(F.col("approx_lines").desc(), "product_number")


def stratified_sales_sample(raw: Extracts, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each fact row kept independently with probability ``fraction``, with its product category.

    Lines are drawn where they are read, so the same seed over the same input
    files gives the same sample; only the sample is cleaned and joined to the dimensions.
    """
    star = Star.build(raw.sample_sales(fraction, seed))
    products = star.product_attrs(keyed=True).select("product_ref", "product_key", "category")
    out = star.lines.join(products, "product_ref", "left").join(star.customer_keys, "customer_ref", "left")
    return out.select(
        "order_number", "product_key", "customer_key", "order_date", "sales_amount", "quantity", "price", "category"
    )


# --- spend clusters (Lloyd's k-means on two features) --------------------------------------


def _nearest(centroids: list[tuple[float, float]]) -> Column:
    """Index of the nearest centroid (lowest index on ties)."""
    dist = [(F.col("x") - cx) ** 2 + (F.col("y") - cy) ** 2 for cx, cy in centroids]
    expr = None
    for i in range(len(dist) - 1):
        cond = None
        for j in range(i + 1, len(dist)):
            c = dist[i] <= dist[j]
            cond = c if cond is None else cond & c
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    last = F.lit(len(dist) - 1)
    return last if expr is None else expr.otherwise(last)


def _farthest_first(points: DataFrame, k: int) -> list[tuple[float, float]]:
    """Deterministic seeding: the smallest point, then repeatedly the point farthest from those chosen."""
    first = points.orderBy("x", "y").select("x", "y").first()
    if first is None:
        return []
    chosen = [(first["x"], first["y"])]
    while len(chosen) < k:
        dists = [(F.col("x") - cx) ** 2 + (F.col("y") - cy) ** 2 for cx, cy in chosen]
        d = dists[0] if len(dists) == 1 else F.least(*dists)
        row = points.select("x", "y", d.alias("d")).orderBy(F.col("d").desc(), "x", "y").first()
        if row is None or row["d"] <= 0:
            break
        chosen.append((row["x"], row["y"]))
    return chosen


def spend_points(star: Star) -> DataFrame:
    """Per known customer: x = log10(1 + spending), y = log10(1 + distinct orders)."""
    per = star.lines.where(F.col("customer_ref").isNotNull()).groupBy("customer_ref").agg(
        long_sum("sales_amount").alias("spending"), F.count_distinct("order_number").alias("orders")
    )
    return per.join(star.customer_keys, "customer_ref", "inner").select(
        "customer_key",
        F.log10(F.lit(1.0) + F.coalesce(F.col("spending"), F.lit(0)).cast("double")).alias("x"),
        F.log10(F.lit(1.0) + F.col("orders").cast("double")).alias("y"),
    )


def customer_spend_clusters(star: Star, k: int = 4) -> DataFrame:
    """Customers grouped into ``k`` clusters by spending and order frequency.

    Lloyd's algorithm to a fixed point: every customer is in the cluster with
    the nearest centroid and every centroid is the mean of its customers.
    Each iteration is one aggregation over the (checkpointed) points; the
    driver holds only the ``k`` centroids. An emptied cluster is re-seeded
    with the point farthest from its centroid.
    """
    checkpoint_root(star.lines.sparkSession)
    points = spend_points(star).checkpoint(eager=True)
    centroids = _farthest_first(points, k)
    while centroids:
        assigned = points.withColumn("cluster", _nearest(centroids))
        stats = {
            r["cluster"]: (r["cx"], r["cy"])
            for r in assigned.groupBy("cluster").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy")).collect()
        }
        new = []
        for i, old in enumerate(centroids):
            if i in stats:
                new.append(stats[i])
            else:
                far = points.select(
                    "x", "y", ((F.col("x") - old[0]) ** 2 + (F.col("y") - old[1]) ** 2).alias("d")
                ).orderBy(F.col("d").desc(), "x", "y").first()
                new.append((far["x"], far["y"]))
        moved = assigned.where(_nearest(new) != F.col("cluster")).limit(1).count()
        centroids = new
        if moved == 0 and len(stats) == len(centroids):
            break
    final = points.withColumn("cluster", _nearest(centroids))
    table = final.sparkSession.createDataFrame(
        [(i, float(cx), float(cy)) for i, (cx, cy) in enumerate(centroids)], "cluster int, cx double, cy double"
    )
    out = final.join(F.broadcast(table), "cluster")
    return out.select("customer_key", "x", "y", F.col("cluster").cast("int").alias("cluster"), "cx", "cy").orderBy(
        "customer_key"
    )


# --- trend forecast -----------------------------------------------------------------------


def monthly_sales_forecast(star: Star, horizon: int = 6) -> DataFrame:
    """Ordinary least squares line through monthly sales, extended ``horizon`` months ahead."""
    months = star.lines.where(F.col("order_date").isNotNull()).groupBy(
        period_start("order_date", "month").alias("month")
    ).agg(long_sum("sales_amount").alias("y"))
    months = months.where(F.col("y").isNotNull())
    first = F.min("month").over(Window.partitionBy())
    pts = months.withColumn("t", month_diff(first, F.col("month")).cast("double")).withColumn(
        "y", F.col("y").cast("double")
    )
    s = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("t").alias("last_t"),
        F.max("month").alias("last_month"),
    ).where(F.col("n") >= 2)
    b = (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / (F.col("n") * F.col("stt") - F.col("st") ** 2)
    s = s.withColumn("b", b).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    ahead = s.select("a", "b", "last_t", "last_month", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select(
        F.add_months("last_month", F.col("h")).alias("forecast_month"),
        (F.col("a") + F.col("b") * (F.col("last_t") + F.col("h"))).alias("predicted_sales"),
    ).orderBy("forecast_month")
