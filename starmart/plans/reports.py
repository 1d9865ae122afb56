"""Reports over the sales star.

Every report follows the same shape: reduce the sales lines to one row per
product or customer reference (and period, where needed), attach dimension
attributes with a left join, then aggregate again by the attribute. The
first aggregation is partial map-side, so a product that holds a large share
of all lines is combined before any shuffle, and the join sees one row per
product or customer instead of one per line. Surrogate keys are only
requested (``keyed=True``) by reports that show them.

Grouping by a text label ignores case and trailing spaces and shows the
smallest spelling, the comparison rule of the warehouse.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import (
    date_literal,
    fold,
    int_div,
    int_mean,
    long_sum,
    min_spelling,
    month_diff,
    percent,
    period_start,
    year_diff,
)
from starmart.operators import (
    deal_rows,
    dense_keys_of,
    running_int_mean,
    running_total,
    share_of_total,
    stack_measures,
    top_k,
    top_k_per_group,
)
from starmart.plans.gold import ATTRIBUTE_ROW_BYTES, Star, sized_broadcast

# Customer segments: lifespan in months and spending threshold.
SEGMENT_MONTHS = 12
SEGMENT_SPEND = 5000


def _label_groups(df: DataFrame, labels: list[str], *aggs: Column) -> DataFrame:
    """Groups by labels compared ignoring case and trailing spaces; shows the smallest spelling."""
    keys = [fold(c).alias(f"_g{i}") for i, c in enumerate(labels)]
    shown = [min_spelling(c).alias(c) for c in labels]
    out = df.groupBy(*keys).agg(*shown, *aggs)
    return out.drop(*[f"_g{i}" for i in range(len(labels))])


def _by_product(star: Star, aggs: list[Column], group: tuple = (), keyed: bool = False, lines=None) -> DataFrame:
    lines = star.lines if lines is None else lines
    per = lines.groupBy("product_ref", *group).agg(*aggs)
    return per.join(star.product_attrs(keyed), "product_ref", "left")


def _by_customer(star: Star, aggs: list[Column], customers: DataFrame, group: tuple = (), lines=None) -> DataFrame:
    """Lines summed per customer, with the columns of ``customers`` (which has ``customer_ref``)."""
    lines = star.lines if lines is None else lines
    return lines.groupBy("customer_ref", *group).agg(*aggs).join(customers, "customer_ref", "left")


def _dated(star: Star) -> DataFrame:
    return star.lines.where(F.col("order_date").isNotNull())


def _share(df: DataFrame, label: str, extra: tuple = ()) -> DataFrame:
    g = _label_groups(df, [label], F.sum("s").alias("total_sales"), *extra)
    g = share_of_total(g, "total_sales", "overall_sales")
    return g.withColumn("percentage_of_total", percent("total_sales", "overall_sales"))


# --- distinct values and ranges -------------------------------------------------


def distinct_countries(star: Star) -> DataFrame:
    """Distinct customer countries, ascending with NULL first; NULL and 'n/a' are separate values."""
    return _label_groups(star.customers_with("locations"), ["country"]).orderBy(F.col("country").asc_nulls_first())


def distinct_marital_statuses(star: Star) -> DataFrame:
    """Distinct customer marital statuses, ascending."""
    return _label_groups(star.customers_with(), ["marital_status"]).orderBy(F.col("marital_status").asc_nulls_first())


def product_hierarchy(star: Star) -> DataFrame:
    """Distinct (category, subcategory, product_name) of current products, sorted."""
    cols = ["category", "subcategory", "product_name"]
    out = star.products.groupBy(*[fold(c).alias(f"_g{i}") for i, c in enumerate(cols)]).agg(
        F.min(F.struct(*cols)).alias("_t")
    )
    return out.select(*[F.col(f"_t.{c}").alias(c) for c in cols]).orderBy(
        *[F.col(c).asc_nulls_first() for c in cols]
    )


def order_date_range(star: Star) -> DataFrame:
    """First and last order date and the months between them (one row)."""
    r = star.lines.agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return r.withColumn("order_range_months", month_diff("first_order_date", "last_order_date"))


def customer_age_range(star: Star, as_of: _dt.date | _dt.datetime | str | None = None) -> DataFrame:
    """Oldest and youngest birthdates and their ages in calendar years at ``as_of`` (one row)."""
    today = date_literal(as_of or _dt.date.today())
    r = star.customers_with("demographics").agg(
        F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate")
    )
    return r.select(
        "oldest_birthdate",
        year_diff("oldest_birthdate", today).alias("oldest_age"),
        "youngest_birthdate",
        year_diff("youngest_birthdate", today).alias("youngest_age"),
    )


# --- headline measures and dimension profiles ------------------------------------


def key_metrics(star: Star) -> DataFrame:
    """Six headline measures as (measure_name, measure_value) rows.

    Each table is scanned once: one aggregation per table, unpivoted. The
    customer count needs only the deduplicated CRM records (one dimension
    row each), not the ERP lookups.
    """
    fact = star.lines.agg(
        long_sum("sales_amount").alias("Total Sales"),
        long_sum("quantity").alias("Total Quantity"),
        int_mean("price").alias("Average Price"),
        F.count_distinct("order_number").cast("long").alias("Total Orders"),
    )
    products = star.products.agg(F.count_distinct(fold("product_name")).cast("long").alias("Total Products"))
    customers = star.customer_ids().agg(F.count(F.lit(1)).cast("long").alias("Total Customers"))
    return stack_measures([fact, products, customers], "measure_name", "measure_value")


def products_by_category(star: Star) -> DataFrame:
    """Current products per category (NULL category included), largest first."""
    g = _label_groups(star.products, ["category"], F.count(F.lit(1)).alias("total_products"))
    return g.orderBy(F.col("total_products").desc(), F.col("category").asc_nulls_first())


def avg_cost_by_category(star: Star) -> DataFrame:
    """Integer mean product cost per category, largest first."""
    g = _label_groups(star.products, ["category"], int_mean("cost").alias("avg_cost"))
    return g.orderBy(F.col("avg_cost").desc_nulls_last(), F.col("category").asc_nulls_first())


def customers_by_country(star: Star) -> DataFrame:
    """Customers per country, buyers or not; NULL (no location) and 'n/a' are separate groups."""
    g = _label_groups(star.customers_with("locations"), ["country"], F.count(F.lit(1)).alias("total_customers"))
    return g.orderBy(F.col("total_customers").desc(), F.col("country").asc_nulls_first())


# --- revenue by dimension ------------------------------------------------------------


def revenue_by_category(star: Star) -> DataFrame:
    """Revenue per product category; unmatched products form the NULL group."""
    per = _by_product(star, [long_sum("sales_amount").alias("s")])
    g = _label_groups(per, ["category"], F.sum("s").alias("total_revenue"))
    return g.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first())


def items_by_country(star: Star) -> DataFrame:
    """Units sold per customer country; no customer or no location form the NULL group."""
    per = _by_customer(star, [long_sum("quantity").alias("q")], star.customer_refs("locations"))
    g = _label_groups(per, ["country"], F.sum("q").alias("total_sold_items"))
    return g.orderBy(F.col("total_sold_items").desc_nulls_last(), F.col("country").asc_nulls_first())


def category_share(star: Star) -> DataFrame:
    """Sales per category with the grand total and each category's percentage."""
    per = _by_product(star, [long_sum("sales_amount").alias("s")])
    out = _share(per, "category").select("category", "total_sales", "overall_sales", "percentage_of_total")
    return out.orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first())


def country_share(star: Star) -> DataFrame:
    """Sales per customer country with the grand total and each country's percentage."""
    per = _by_customer(star, [long_sum("sales_amount").alias("s")], star.customer_refs("locations"))
    out = _share(per, "country").select("country", "total_sales", "overall_sales", "percentage_of_total")
    return out.orderBy(F.col("total_sales").desc_nulls_last(), F.col("country").asc_nulls_first())


def product_line_performance(star: Star) -> DataFrame:
    """Sales, units and share of total per product line."""
    per = _by_product(star, [long_sum("sales_amount").alias("s"), long_sum("quantity").alias("q")])
    out = _share(per, "product_line", (F.sum("q").alias("total_quantity"),))
    out = out.select("product_line", "total_sales", "total_quantity", "overall_sales", "percentage_of_total")
    return out.orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_line").asc_nulls_first())


def subcategory_share(star: Star) -> DataFrame:
    """Each subcategory's sales and its share within its category."""
    per = _by_product(star, [long_sum("sales_amount").alias("s")])
    # Whatever has no category forms one group.
    per = per.withColumn("subcategory", F.when(F.col("category").isNotNull(), F.col("subcategory")))
    g = _label_groups(per, ["category", "subcategory"], F.sum("s").alias("total_sales"))
    g = g.withColumn("category_sales", F.sum("total_sales").over(Window.partitionBy(fold("category"))))
    out = g.withColumn("percentage_of_category", percent("total_sales", "category_sales"))
    return out.orderBy(
        F.col("category").asc_nulls_first(), F.col("total_sales").desc_nulls_last(), F.col("subcategory").asc_nulls_first()
    )


def country_category_rollup(star: Star) -> DataFrame:
    """Revenue by (country, category) with per-country subtotals and a grand total.

    Sales are summed per country and product before products are looked up, so
    a product that holds a large share of all lines adds one row per country.
    """
    per = star.lines.groupBy("customer_ref", "product_ref").agg(long_sum("sales_amount").alias("s"))
    per = per.join(star.customer_refs("locations").select("customer_ref", "country"), "customer_ref", "left")
    per = per.groupBy(fold("country").alias("_c"), "product_ref").agg(F.min("country").alias("country"), F.sum("s").alias("s"))
    per = per.join(star.product_attrs().select("product_ref", "category"), "product_ref", "left")
    r = per.rollup("_c", fold("category").alias("_k")).agg(
        F.grouping_id().alias("_level"),
        F.min("country").alias("country"),
        F.min("category").alias("category"),
        F.sum("s").alias("total_sales"),
    )
    level = (
        F.when(F.col("_level") == 0, F.lit("country_category"))
        .when(F.col("_level") == 1, F.lit("country"))
        .otherwise(F.lit("total"))
    )
    return r.select(
        level.alias("level"),
        F.when(F.col("_level") < 3, F.col("country")).alias("country"),
        F.when(F.col("_level") == 0, F.col("category")).alias("category"),
        "total_sales",
    ).orderBy("level", F.col("country").asc_nulls_first(), F.col("category").asc_nulls_first())


def sales_by_gender_and_marital_status(star: Star) -> DataFrame:
    """Buyers and revenue per (gender, marital_status); lines without a customer form (NULL, NULL)."""
    per = _by_customer(star, [long_sum("sales_amount").alias("s")], star.customer_refs("demographics"))
    g = _label_groups(
        per, ["gender", "marital_status"], F.count("customer_id").alias("buyers"), F.sum("s").alias("total_sales")
    )
    return g.orderBy(F.col("total_sales").desc_nulls_last(), "gender", "marital_status")


# --- time series -----------------------------------------------------------------------


def monthly_sales(star: Star) -> DataFrame:
    """Sales, distinct customers and units per calendar month, ascending."""
    per = _by_customer(
        star,
        [long_sum("sales_amount").alias("s"), long_sum("quantity").alias("q")],
        star.customer_ids(),
        group=(period_start("order_date", "month").alias("order_date"),),
        lines=_dated(star),
    )
    g = per.groupBy("order_date").agg(
        F.sum("s").alias("total_sales"),
        F.count("customer_id").alias("total_customers"),
        F.sum("q").alias("total_quantity"),
    )
    return g.orderBy("order_date")


def yearly_running_sales(star: Star) -> DataFrame:
    """Yearly sales and the running total across years."""
    g = _dated(star).groupBy(period_start("order_date", "year").alias("order_date")).agg(
        long_sum("sales_amount").alias("total_sales")
    )
    return running_total(g, "order_date", "total_sales", "running_total_sales")


def moving_average_price(star: Star) -> DataFrame:
    """Yearly integer mean price and its cumulative integer mean across years."""
    g = _dated(star).groupBy(period_start("order_date", "year").alias("order_date")).agg(
        int_mean("price").alias("avg_price")
    )
    return running_int_mean(g, "order_date", "avg_price", "moving_average_price").orderBy("order_date")


def monthly_order_value(star: Star) -> DataFrame:
    """Distinct orders, sales and the truncated average order value per month."""
    g = _dated(star).groupBy(period_start("order_date", "month").alias("order_month")).agg(
        F.count_distinct("order_number").cast("long").alias("orders"),
        long_sum("sales_amount").alias("total_sales"),
    )
    return g.withColumn("avg_order_value", int_div("total_sales", "orders")).orderBy("order_month")


def monthly_category_sales(star: Star) -> DataFrame:
    """Sales, units and distinct orders per calendar month and product category."""
    month = period_start("order_date", "month").alias("order_month")
    lines = _dated(star).select("product_ref", month, "order_number", "sales_amount", "quantity")
    products = star.product_attrs().select("product_ref", "category", fold("category").alias("_g"))
    named = lines.join(products, "product_ref", "left").drop("product_ref")
    orders = deal_rows(named, star.lines.count(), "order_month", "_g", "order_number").groupBy("order_month", "_g", "order_number").agg(
        F.min("category").alias("category"), long_sum("sales_amount").alias("s"), long_sum("quantity").alias("q")
    )
    g = orders.groupBy("order_month", "_g").agg(
        F.min("category").alias("category"),
        F.sum("s").alias("total_sales"),
        F.sum("q").alias("total_quantity"),
        F.count("order_number").alias("order_count"),
    )
    return g.drop("_g").orderBy("order_month", F.col("category").asc_nulls_first())


def category_yoy_growth(star: Star) -> DataFrame:
    """Yearly sales per category with the previous year's sales and the growth percentage."""
    year = F.year("order_date").alias("order_year")
    per = _by_product(star, [long_sum("sales_amount").alias("s")], group=(year,), lines=_dated(star))
    g = per.groupBy(fold("category").alias("_g"), "order_year").agg(
        F.min("category").alias("category"), F.sum("s").alias("total_sales")
    )
    w = Window.partitionBy("_g").orderBy("order_year")
    prev = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1, F.lag("total_sales").over(w))
    g = g.withColumn("previous_year_sales", prev)
    growth = percent(F.col("total_sales") - F.col("previous_year_sales"), F.col("previous_year_sales"))
    return g.select(
        "category", "order_year", "total_sales", "previous_year_sales", growth.alias("growth_percent")
    ).orderBy(F.col("category").asc_nulls_first(), "order_year")


def yearly_country_sales(star: Star) -> DataFrame:
    """Sales, units and distinct buyers per customer country and year."""
    per = _by_customer(
        star,
        [long_sum("sales_amount").alias("s"), long_sum("quantity").alias("q")],
        star.customer_refs("locations"),
        group=(F.year("order_date").alias("order_year"),),
        lines=_dated(star),
    )
    g = per.groupBy(fold("country").alias("_g"), "order_year").agg(
        F.min("country").alias("country"),
        F.sum("s").alias("total_sales"),
        F.sum("q").alias("total_quantity"),
        F.count("customer_id").alias("buyers"),
    )
    return g.select("country", "order_year", "total_sales", "total_quantity", "buyers").orderBy(
        F.col("country").asc_nulls_first(), "order_year"
    )


def shipping_lead_time(star: Star) -> DataFrame:
    """Days from order to shipment per order year, with early and late shipments."""
    days = F.datediff("shipping_date", "order_date")
    rows = star.lines.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
    g = rows.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(days).alias("avg_ship_days"),
        F.max(days).alias("max_ship_days"),
        F.count_if(F.col("shipping_date") < F.col("order_date")).alias("ship_before_order"),
        F.count_if(F.col("due_date").isNotNull() & (F.col("due_date") < F.col("shipping_date"))).alias(
            "shipped_after_due"
        ),
    )
    return g.orderBy("order_year")


# --- customers ---------------------------------------------------------------------------


def _lifecycle_rows(star: Star, keyed: bool) -> DataFrame:
    """Per-customer spending and order range; unmatched and NULL customers form one NULL group."""
    who = "customer_key" if keyed else "customer_id"
    per = _by_customer(
        star,
        [long_sum("sales_amount").alias("sp"), F.min("order_date").alias("fo"), F.max("order_date").alias("lo")],
        star.customer_keys if keyed else star.customer_ids(),
    )
    g = per.groupBy(F.col(who).alias("_who")).agg(
        F.sum("sp").alias("total_spending"), F.min("fo").alias("first_order"), F.max("lo").alias("last_order")
    )
    return g.withColumn("lifespan", month_diff("first_order", "last_order"))


def segment(lifespan: Column, spending: Column, months: int = SEGMENT_MONTHS, spend: int = SEGMENT_SPEND) -> Column:
    """VIP: long history and high spending; Regular: long history; otherwise New."""
    long_history = lifespan >= months
    return (
        F.when(long_history & (spending > spend), F.lit("VIP"))
        .when(long_history & (spending <= spend), F.lit("Regular"))
        .otherwise(F.lit("New"))
    )


def customer_lifecycle(star: Star, months: int = SEGMENT_MONTHS, spend: int = SEGMENT_SPEND) -> DataFrame:
    """Per customer key: spending, first and last order, lifespan and segment."""
    g = _lifecycle_rows(star, keyed=True)
    return g.select(
        F.col("_who").alias("customer_key"),
        "total_spending",
        "first_order",
        "last_order",
        "lifespan",
        segment(F.col("lifespan"), F.col("total_spending"), months, spend).alias("customer_segment"),
    ).orderBy(F.col("customer_key").asc_nulls_first())


def customer_segments(star: Star, months: int = SEGMENT_MONTHS, spend: int = SEGMENT_SPEND) -> DataFrame:
    """Customers per segment; the NULL customer is classified but counts 0."""
    g = _lifecycle_rows(star, keyed=False)
    g = g.withColumn("customer_segment", segment(F.col("lifespan"), F.col("total_spending"), months, spend))
    out = g.groupBy("customer_segment").agg(F.count("_who").alias("total_customers"))
    return out.orderBy(F.col("total_customers").desc(), "customer_segment")


def segment_revenue(star: Star, months: int = SEGMENT_MONTHS, spend: int = SEGMENT_SPEND) -> DataFrame:
    """Customers, total and truncated average spending per segment (known customers only)."""
    g = _lifecycle_rows(star, keyed=False).where(F.col("_who").isNotNull())
    g = g.withColumn("customer_segment", segment(F.col("lifespan"), F.col("total_spending"), months, spend))
    out = g.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("total_spending").alias("total_spending"),
        int_mean("total_spending").alias("avg_spending"),
    )
    return out.orderBy(F.col("total_spending").desc_nulls_last(), "customer_segment")


def top_customers(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most revenue; lines without a customer pool into one NULL customer.

    Revenue is summed per customer id before anything is joined. Only the
    ``k`` winners need surrogate keys, so on a star built from extracts their
    keys are counted (1 + customers with a smaller id) in one aggregation
    instead of keying the whole dimension.
    """
    spark = star.lines.sparkSession
    if star.is_stored:
        per = _by_customer(star, [long_sum("sales_amount").alias("s")], star.customer_keys)
        g = per.groupBy("customer_key").agg(F.sum("s").alias("total_revenue"))
        best = top_k(g, k, "total_revenue", ["customer_key"])
        names = star.dim_customers.select("customer_key", "first_name", "last_name")
        out = best.join(F.broadcast(names.join(F.broadcast(best), "customer_key", "left_semi")), "customer_key", "left")
    else:
        per = _by_customer(star, [long_sum("sales_amount").alias("s")], star.customer_ids())
        g = per.groupBy("customer_id").agg(F.sum("s").alias("total_revenue"))
        winners = top_k(g, k, "total_revenue", ["customer_id"]).collect()
        ids = [r["customer_id"] for r in winners]
        known = [i for i in ids if i is not None]
        keys = dict(zip(known, dense_keys_of(star.customer_ids(), ["customer_id"], [(i,) for i in known]), strict=True))
        best = spark.createDataFrame(
            [(r["customer_id"], keys.get(r["customer_id"]), r["total_revenue"]) for r in winners],
            "customer_id bigint, customer_key bigint, total_revenue bigint",
        )
        names = star.customers_with().where(F.col("customer_id").isin(known)).select("customer_id", "first_name", "last_name")
        out = best.join(F.broadcast(names), "customer_id", "left")
    return out.select("customer_key", "first_name", "last_name", "total_revenue").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()
    )


def days_between_orders(star: Star) -> DataFrame:
    """Distinct order days and the mean gap between them per known customer."""
    days = (
        star.lines.where(F.col("customer_ref").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_ref", "order_date")
        .distinct()
    )
    per = days.groupBy("customer_ref").agg(
        F.count(F.lit(1)).alias("order_days"), F.min("order_date").alias("_first"), F.max("order_date").alias("_last")
    )
    out = per.join(star.customer_keys, "customer_ref", "inner")
    gap = F.when(
        F.col("order_days") > 1, F.datediff("_last", "_first").cast("double") / (F.col("order_days") - 1)
    )
    return out.select("customer_key", "order_days", gap.alias("avg_gap_days")).orderBy("customer_key")


def first_purchase_cohorts(star: Star) -> DataFrame:
    """New buyers per month of first purchase and their spending since (dated or not)."""
    per = star.lines.where(F.col("customer_ref").isNotNull()).groupBy("customer_ref").agg(
        F.min("order_date").alias("_first"), long_sum("sales_amount").alias("s")
    )
    known = per.where(F.col("_first").isNotNull()).join(
        star.customer_ids().select("customer_ref"), "customer_ref", "left_semi"
    )
    out = known.groupBy(period_start("_first", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("new_customers"), F.sum("s").alias("cohort_sales")
    )
    return out.orderBy("cohort_month")


def _active_months(star: Star, month: str) -> DataFrame:
    """Each known customer's months with dated lines, once each; a customer's rows lie together."""
    lines = star.lines.where(F.col("customer_ref").isNotNull() & F.col("order_date").isNotNull())
    months = lines.select("customer_ref", period_start("order_date", "month").alias(month))
    active = deal_rows(months, star.lines.count(), "customer_ref").distinct()
    return active.join(star.customer_ids().select("customer_ref"), "customer_ref", "left_semi")


def cohort_retention(star: Star) -> DataFrame:
    """Active customers of each first-purchase cohort in each later month."""
    active = _active_months(star, "month")
    w = Window.partitionBy("customer_ref")
    active = active.withColumn("cohort_month", F.min("month").over(w))
    ret = active.groupBy("cohort_month", month_diff("cohort_month", "month").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    at_first = F.max(F.when(F.col("months_since") == 0, F.col("active_customers")))
    sized = ret.withColumn("cohort_size", at_first.over(Window.partitionBy("cohort_month")))
    return sized.orderBy("cohort_month", "months_since")


# --- products ----------------------------------------------------------------------------


PRODUCT_KEY_ORDER = ["start_date", "product_number", "product_id"]


def _product_revenue(star: Star) -> DataFrame:
    per = _by_product(
        star, [long_sum("sales_amount").alias("total_revenue"), long_sum("quantity").alias("total_quantity")], keyed=True
    )
    return per.where(F.col("product_key").isNotNull())


def _key_picked_products(star: Star, picked: DataFrame) -> DataFrame:
    """Adds product_key to a bounded set of product rows by counting the products ordered before each."""
    rows = picked.collect()
    order_values = [tuple(r[c] for c in PRODUCT_KEY_ORDER) for r in rows]
    keys = dense_keys_of(star.products, PRODUCT_KEY_ORDER, order_values)
    schema = T.StructType([*picked.schema.fields, T.StructField("product_key", T.LongType())])
    return star.lines.sparkSession.createDataFrame([(*tuple(r), key) for r, key in zip(rows, keys, strict=True)], schema)


def _unkeyed_product_revenue(star: Star) -> DataFrame:
    per = _by_product(star, [long_sum("sales_amount").alias("total_revenue"), long_sum("quantity").alias("total_quantity")])
    return per.where(F.col("product_number").isNotNull())


def top_products(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` current products with the highest revenue.

    On a star built from extracts only the winners are keyed (by counting),
    not the whole product dimension.
    """
    if star.is_stored:
        best = top_k(_product_revenue(star), k, "total_revenue", ["product_key"])
    else:
        per = _unkeyed_product_revenue(star).select(
            *PRODUCT_KEY_ORDER, "product_name", "category", "total_revenue", "total_quantity"
        )
        best = _key_picked_products(star, top_k(per, k, "total_revenue", PRODUCT_KEY_ORDER))
    return best.select("product_key", "product_name", "category", "total_revenue", "total_quantity").orderBy(
        F.col("total_revenue").desc_nulls_last(), "product_key"
    )


def top_products_per_category(star: Star, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest revenue within each category."""
    if star.is_stored:
        per = _product_revenue(star).withColumn("_g", fold("category"))
        best = top_k_per_group(per, k, ["_g"], "total_revenue", "rank_in_category", ["product_key"])
    else:
        per = _unkeyed_product_revenue(star).withColumn("_g", fold("category"))
        ranked = top_k_per_group(per, k, ["_g"], "total_revenue", "rank_in_category", PRODUCT_KEY_ORDER)
        best = _key_picked_products(
            star, ranked.select(*PRODUCT_KEY_ORDER, "category", "product_name", "total_revenue", "rank_in_category")
        )
    return best.select("category", "product_key", "product_name", "total_revenue", "rank_in_category").orderBy(
        F.col("category").asc_nulls_first(), "rank_in_category"
    )


def actively_sold_products(star: Star) -> DataFrame:
    """Current products with at least one sales line."""
    sold = star.lines.select("product_ref").distinct()
    out = star.product_attrs(keyed=True).join(sold, "product_ref", "left_semi")
    return out.select("product_key", "product_number", "product_name", "category", "subcategory", "product_line").orderBy(
        "product_key"
    )


def unsold_products(star: Star) -> DataFrame:
    """Current products that no sales line refers to."""
    sold = star.lines.select("product_ref").distinct()
    out = star.product_attrs(keyed=True).join(sold, "product_ref", "left_anti")
    return out.select("product_key", "product_number", "product_name", "category", "start_date").orderBy("product_key")


# --- orders and line detail ----------------------------------------------------------------


def order_summary(star: Star) -> DataFrame:
    """One row per order number: lines, distinct products, amount, units and first order date."""
    return star.lines.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("product_ref").cast("long").alias("distinct_products"),
        long_sum("sales_amount").alias("total_sales"),
        long_sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
    )


def sales_detail(star: Star) -> DataFrame:
    """Every sales line with all descriptive attributes of its customer and product."""
    customers = star.customer_attrs(keyed=True).select(
        "customer_ref",
        "customer_key",
        "customer_id",
        "customer_number",
        "first_name",
        "last_name",
        "country",
        "marital_status",
        "gender",
        "birthdate",
    )
    products = star.product_attrs(keyed=True).select(
        "product_ref",
        "product_key",
        "product_id",
        "product_number",
        "product_name",
        "category",
        "subcategory",
        "maintenance",
        "product_line",
        "cost",
    )
    customers = sized_broadcast(customers, star.dim_rows("customers"), ATTRIBUTE_ROW_BYTES)
    products = sized_broadcast(products, star.dim_rows("products"), ATTRIBUTE_ROW_BYTES)
    # Products first: their attributes repeat from line to line, so they add little to the lines that are shuffled next.
    out = star.lines.join(products, "product_ref", "left").drop("product_ref").join(customers, "customer_ref", "left")
    return out.select(
        "order_number",
        "order_date",
        "shipping_date",
        "due_date",
        "sales_amount",
        "quantity",
        "price",
        "product_key",
        "customer_key",
        "customer_id",
        "customer_number",
        "first_name",
        "last_name",
        "country",
        "marital_status",
        "gender",
        "birthdate",
        "product_id",
        "product_number",
        "product_name",
        "category",
        "subcategory",
        "maintenance",
        "product_line",
        "cost",
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table, for eyeballing a load."""
    return df.limit(n)


# --- purchase behaviour --------------------------------------------------------------------------


def basket_size_distribution(star: Star) -> DataFrame:
    """Orders by their number of lines and of distinct products, with their sales.

    One row per (line_count, distinct_products) that some order has: orders =
    how many orders have that shape; total_sales = their summed amounts.
    Lines without an order number are left out.
    """
    per_order = (
        star.lines.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("product_ref").cast("long").alias("distinct_products"),
            long_sum("sales_amount").alias("s"),
        )
    )
    out = per_order.groupBy("line_count", "distinct_products").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("s").alias("total_sales")
    )
    return out.orderBy("line_count", "distinct_products")


def repeat_purchase_rate(star: Star, months_ahead: int = 3) -> DataFrame:
    """Per month: known buyers, how many buy again within the next ``months_ahead`` months, and the share.

    A customer's active months come from dated lines; the next active month
    is found with a window over that customer's (at most one per month) rows.
    """
    active = _active_months(star, "order_month")
    nxt = F.lead("order_month").over(Window.partitionBy("customer_ref").orderBy("order_month"))
    active = active.withColumn("_gap", month_diff(F.col("order_month"), nxt))
    out = active.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_gap") <= months_ahead).alias("repeat_buyers"),
    )
    return out.withColumn("repeat_rate", percent("repeat_buyers", "buyers")).orderBy("order_month")
