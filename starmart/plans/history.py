"""What changed over time: product costs, customer records, and profit at the costs of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import crm_gender, fold, marital_status, percent, trim_spaces
from starmart.plans.gold import Star
from starmart.plans.silver import silver_products


def product_cost_changes(raw_products: DataFrame) -> DataFrame:
    """Each product version's cost beside that of the version before it, from the raw product extract."""
    before = F.lag("prd_cost").over(Window.partitionBy("raw_key").orderBy("prd_start_dt", "prd_id"))
    versions = silver_products(raw_products, keep_raw_key=True).withColumn("previous_cost", before)
    return versions.select(
        "raw_key", "prd_id", "prd_start_dt", "prd_end_dt", "prd_cost", "previous_cost",
        (F.col("prd_cost") - F.col("previous_cost")).alias("cost_change"),
    )


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Dated versions of each customer's name, marital status and gender, from the raw customer extract.

    Of several records of one date the smallest counts. Undated records count
    only for customers without a dated one. Successive equal records are one version.
    """
    values = F.struct(
        trim_spaces("cst_firstname").alias("first_name"),
        trim_spaces("cst_lastname").alias("last_name"),
        marital_status("cst_marital_status").alias("marital_status"),
        crm_gender("cst_gndr").alias("gender"),
    )
    records = raw_customers.where(F.col("cst_id").isNotNull()).groupBy(
        F.col("cst_id").alias("customer_id"), F.col("cst_create_date").alias("valid_from")
    ).agg(F.min(values).alias("v"))
    own = Window.partitionBy("customer_id")
    in_time = own.orderBy("valid_from")
    dated = records.withColumn("_last", F.max("valid_from").over(own)).where("valid_from IS NOT NULL OR _last IS NULL")
    starts = dated.withColumn("_before", F.lag("v").over(in_time)).where(~F.col("v").eqNullSafe(F.col("_before")))
    return starts.select("customer_id", "valid_from", F.date_sub(F.lead("valid_from").over(in_time), 1).alias("valid_to"), "v.*")


def gross_profit_by_category(star: Star) -> DataFrame:
    """Yearly sales, cost and profit per category, each line costed at the product version in force on its order date.

    Lines are summed per product and day first, so a hot product joins its
    versions as one row a day. Lines without a version, an amount or a
    quantity cannot be costed; their sales are shown apart. Needs the silver
    tables, since gold keeps current versions only.
    """
    sales, units = F.col("sales_amount").cast("long"), F.col("quantity").cast("long")
    whole = sales.isNotNull() & units.isNotNull()
    days = star.lines.where(F.col("order_date").isNotNull()).groupBy("product_ref", "order_date").agg(
        F.sum(F.when(whole, sales)).alias("sales"), F.sum(F.when(whole, units)).alias("units"), F.sum(F.when(~whole, sales)).alias("rest")
    )
    started = star.silver.products.where(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull())
    versions = started.groupBy(fold("prd_key").alias("_ref"), F.col("prd_start_dt").alias("_since")).agg(
        F.max(F.struct("prd_id", "prd_cost", "cat_id")).alias("_v")
    )
    until = F.lead("_since").over(Window.partitionBy("_ref").orderBy("_since"))
    versions = versions.select("_ref", "_since", until.alias("_until"), F.col("_v.prd_cost").alias("cost"), F.col("_v.cat_id").alias("cat_id"))
    categories = star.silver.categories.select(fold("id").alias("_c"), F.col("cat").alias("category"))
    versions = versions.join(categories, fold("cat_id") == F.col("_c"), "left")
    in_force = (F.col("order_date") >= F.col("_since")) & (F.col("_until").isNull() | (F.col("order_date") < F.col("_until")))
    costed = days.join(versions, (F.col("product_ref") == F.col("_ref")) & in_force, "left")
    known = F.col("cost").isNotNull()
    everything = F.coalesce(F.col("sales") + F.col("rest"), "sales", "rest")
    g = costed.groupBy(F.year("order_date").alias("order_year"), fold("category").alias("_g")).agg(
        F.min("category").alias("category"),
        F.sum(F.when(known, F.col("sales"))).alias("total_sales"),
        F.sum(F.when(known, F.col("units") * F.col("cost"))).alias("total_cost"),
        F.sum(F.when(known, F.col("rest")).otherwise(everything)).alias("uncosted_sales"),
    )
    g = g.withColumn("gross_profit", F.col("total_sales") - F.col("total_cost"))
    return g.select(
        "order_year", "category", "total_sales", "total_cost", "gross_profit",
        percent("gross_profit", "total_sales").alias("margin_percent"), "uncosted_sales",
    ).orderBy("order_year", F.col("category").asc_nulls_first())
