"""Distinct buyers of any range of months, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.warehouse import Warehouse

# Base-2 logarithm of a sketch's registers: 16 KB a month and a standard error below 1 %.
SKETCH_SIZE = 14
TABLE = "monthly_customer_sketches"


def store_monthly_sketches(warehouse: Warehouse, sales: DataFrame) -> None:
    """Replaces the stored summaries: one sketch of the buyers per month with dated lines.

    Takes silver sales lines. Sketches are built map-side and merged, so a
    month's size doesn't matter. Lines without a customer count for their
    month only.
    """
    month = F.trunc("sls_order_dt", "month").alias("order_month")
    buyers = F.hll_sketch_agg("sls_cust_id", SKETCH_SIZE).alias("buyers")
    warehouse.overwrite("gold", TABLE, sales.where(F.col("sls_order_dt").isNotNull()).groupBy(month).agg(buyers))


def customers_by_month_range(sketches: DataFrame) -> DataFrame:
    """Estimated number of different buyers for every pair of months, from the monthly sketches alone.

    Each month is sent to all months up to it, where a running union then
    covers the ranges that start there: one merge per range.
    """
    first = F.min("order_month").over(Window.partitionBy())
    starts = sketches.withColumn("_first", first).select(
        F.explode(F.expr("sequence(_first, order_month, interval 1 month)")).alias("from_month"),
        F.col("order_month").alias("to_month"),
        "buyers",
    )
    starts = starts.join(sketches.select(F.col("order_month").alias("from_month")), "from_month", "left_semi")
    so_far = F.hll_union_agg("buyers").over(Window.partitionBy("from_month").orderBy("to_month"))
    return starts.select("from_month", "to_month", F.hll_sketch_estimate(so_far).alias("approx_customers"))
