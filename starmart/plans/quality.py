"""Data-quality reports and constraint checks over the raw extracts and the star.

The checks report violations as rows so an operator can see what a gold load
would reject; the gold load runs the same checks and refuses to write when
any returns a row. Counting reports reduce each table with one aggregation
(``count_if`` per problem) and stack the results.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    fold,
    int_to_date,
    long_sum,
    null_outside,
    date_literal,
    repair_price,
    repair_sales,
    strip_prefix,
)
from starmart.operators import (
    check_foreign_key,
    check_max_length,
    check_not_null,
    check_primary_key,
    check_unique,
    deal_rows,
)
from starmart.plans.gold import Star
from starmart.plans.silver import EARLIEST_BIRTHDATE
from starmart.schemas import BRONZE, TEXT_WIDTH, text_columns
from starmart.sources.extracts import Extracts

SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def _stack(df: DataFrame, table_name: str, name_col: str, value_col: str) -> DataFrame:
    """Turns a one-row aggregate into (table_name, name, value) rows."""
    return df.unpivot([], df.columns, name_col, value_col).select(
        F.lit(table_name).alias("table_name"), name_col, F.col(value_col).cast("long").alias(value_col)
    )


# --- constraint checks over the star as built ---------------------------------------------


def check_primary_keys(star: Star) -> DataFrame:
    """Surrogate key values that are NULL or repeated, per gold table."""
    return (
        check_primary_key(star.dim_customers, "customer_key", "dim_customers")
        .unionByName(check_primary_key(star.dim_products, "product_key", "dim_products"))
        .unionByName(check_primary_key(star.fact(with_key=True), "sales_key", "fact_sales"))
    )


def check_business_keys_unique(star: Star) -> DataFrame:
    """Business keys held by more than one dimension row (customer_id; folded product_number)."""
    return check_unique(star.customers, F.col("customer_id"), "dim_customers").unionByName(
        check_unique(star.products, fold("product_number"), "dim_products")
    )


def check_required_columns(star: Star) -> DataFrame:
    """NULL counts of gold columns that must always be filled (only columns with NULLs)."""
    return (
        check_not_null(star.fact(), ["order_number"], "fact_sales")
        .unionByName(check_not_null(star.customers, ["customer_id"], "dim_customers"))
        .unionByName(check_not_null(star.products, ["product_id", "product_number"], "dim_products"))
    )


def check_foreign_keys(star: Star) -> DataFrame:
    """Fact keys that are not NULL and have no row in their dimension."""
    fact = star.fact()
    return check_foreign_key(fact, "product_key", star.dim_products, "product_key", "product_key").unionByName(
        check_foreign_key(fact, "customer_key", star.dim_customers, "customer_key", "customer_key")
    )


def check_text_widths(raw: Extracts) -> DataFrame:
    """Per extract and text column: values longer than the declared width and the longest."""
    out = None
    for name, df in raw.by_name().items():
        part = check_max_length(df, text_columns(BRONZE[name]), name, TEXT_WIDTH)
        out = part if out is None else out.unionByName(part)
    return out


# --- problems found and repaired -----------------------------------------------------------


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def quality_report(raw: Extracts, star: Star, as_of: _dt.date | _dt.datetime | None = None) -> DataFrame:
    """Counts of problems found and repaired between raw extracts and gold, per table and check.

    Every check appears, with zero counts included.
    """
    as_of = as_of or _dt.datetime.now()
    c = raw.cust_info
    cust = _stack(
        c.agg(
            F.count_if(F.col("cst_id").isNull()).alias("null_id"),
            (F.count("cst_id") - F.count_distinct("cst_id")).alias("dropped_copy"),
        ),
        "crm_cust_info",
        "check_name",
        "row_count",
    )

    cats = star.silver.categories.select(fold("id").alias("_k"))
    unmatched_cat = star.silver.products.join(cats, fold("cat_id") == F.col("_k"), "left_anti")
    prd = _stack(
        unmatched_cat.agg(F.count(F.lit(1)).alias("unmatched_category")), "crm_prd_info", "check_name", "row_count"
    )

    s = raw.sales_details
    sales_q, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    nulled = [
        F.count_if(F.col(col).isNotNull() & int_to_date(col, "null").isNull()).alias(alias)
        for col, alias in zip(
            SALES_DATE_COLUMNS, ("order_date_nulled", "ship_date_nulled", "due_date_nulled"), strict=True
        )
    ]
    sales = _stack(
        s.agg(
            *nulled,
            F.count_if(_differs(repair_sales(sales_q, qty, price).cast("int"), sales_q)).alias("sales_repaired"),
            F.count_if(_differs(repair_price(sales_q, qty, price), price)).alias("price_repaired"),
        ),
        "crm_sales_details",
        "check_name",
        "row_count",
    )
    by_product = star.lines.groupBy("product_ref").agg(F.count(F.lit(1)).alias("n"))
    no_product = by_product.join(star.product_attrs().select("product_ref"), "product_ref", "left_anti")
    by_customer = star.lines.groupBy("customer_ref").agg(F.count(F.lit(1)).alias("n"))
    no_customer = by_customer.join(star.customer_ids().select("customer_ref"), "customer_ref", "left_anti")
    unmatched_lines = _stack(
        no_product.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unmatched_product")),
        "crm_sales_details",
        "check_name",
        "row_count",
    ).unionByName(
        _stack(
            no_customer.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unmatched_customer")),
            "crm_sales_details",
            "check_name",
            "row_count",
        )
    )

    known = star.silver.customers.select(fold("cst_key").alias("_k"))
    demo_raw = raw.cust_az12
    bdate_ok = null_outside("bdate", date_literal(EARLIEST_BIRTHDATE), date_literal(as_of))
    demo = _stack(
        demo_raw.agg(F.count_if(F.col("bdate").isNotNull() & bdate_ok.isNull()).alias("birthdate_nulled")),
        "erp_cust_az12",
        "check_name",
        "row_count",
    )
    demo_unmatched = demo_raw.select(fold(strip_prefix("cid", "NAS")).alias("_c")).join(
        known, F.col("_c") == F.col("_k"), "left_anti"
    )
    demo = demo.unionByName(
        _stack(
            demo_unmatched.agg(F.count(F.lit(1)).alias("unmatched_customer")), "erp_cust_az12", "check_name", "row_count"
        )
    )
    loc_unmatched = star.silver.locations.select(fold("cid").alias("_c")).join(
        known, F.col("_c") == F.col("_k"), "left_anti"
    )
    loc = _stack(
        loc_unmatched.agg(F.count(F.lit(1)).alias("unmatched_customer")), "erp_loc_a101", "check_name", "row_count"
    )
    return cust.unionByName(prd).unionByName(sales).unionByName(unmatched_lines).unionByName(demo).unionByName(loc)


def unmatched_keys(star: Star) -> DataFrame:
    """Sales product numbers and customer ids that match no dimension row, with line counts and dates."""
    aggs = [
        F.count(F.lit(1)).alias("line_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]
    products = star.lines.groupBy("product_ref").agg(*aggs)
    products = products.join(star.product_attrs().select("product_ref"), "product_ref", "left_anti")
    bought = star.lines.where(F.col("customer_ref").isNotNull()).select("customer_ref", "order_date")
    customers = deal_rows(bought, star.lines.count(), "customer_ref").groupBy("customer_ref").agg(*aggs)
    customers = customers.join(star.customer_ids().select("customer_ref"), "customer_ref", "left_anti")
    cols = ["line_count", "first_order_date", "last_order_date"]
    return products.select(
        F.lit("product").alias("key_type"), F.col("product_ref").cast("string").alias("key_value"), *cols
    ).unionByName(
        customers.select(F.lit("customer").alias("key_type"), F.col("customer_ref").cast("string").alias("key_value"), *cols)
    )


def duplicate_customer_records(raw: Extracts) -> DataFrame:
    """CRM customer ids arriving as several records, and the record date that survives."""
    g = raw.cust_info.where(F.col("cst_id").isNotNull()).groupBy("cst_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("cst_create_date").alias("dated_rows"),
        F.max("cst_create_date").alias("latest_create_date"),
    )
    return g.where(F.col("row_count") > 1).orderBy("cst_id")


def repeated_sales_lines(raw: Extracts) -> DataFrame:
    """Sales lines that arrive more than once, equal in every column, and the amount that their repeats add."""
    copies = F.count(F.lit(1))
    columns = BRONZE["crm_sales_details"].names
    dealt = deal_rows(raw.sales_details, raw.sales_details.count(), *columns)
    lines = dealt.groupBy(*columns).agg(copies.alias("copies")).where("copies > 1")
    amount = repair_sales(F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")).cast("long")
    return lines.withColumn("extra_sales", (F.col("copies") - 1) * amount)


def invalid_sales_dates(raw: Extracts) -> DataFrame:
    """Raw sales date values that cleaning turns into NULL, per column and value."""
    stacked = raw.sales_details.select(*SALES_DATE_COLUMNS).unpivot([], list(SALES_DATE_COLUMNS), "column_name", "raw_value")
    v = F.col("raw_value")
    bad = stacked.where(v.isNotNull() & ~v.between(10_000_000, 99_999_999))
    return bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("line_count")).orderBy(
        "column_name", "raw_value"
    )


def layer_reconciliation(raw: Extracts, star: Star) -> DataFrame:
    """Row counts and sales totals of raw, silver and gold, one row per measure."""
    n = F.count(F.lit(1))

    def measures(layer: str, sales: DataFrame, amount: str, customers: DataFrame, products: DataFrame) -> DataFrame:
        parts = [
            sales.agg(n.alias("sales_lines"), long_sum(amount).alias("sales_amount")),
            customers.agg(n.alias("customers")),
            products.agg(n.alias("products")),
        ]
        out = None
        for p in parts:
            rows = p.unpivot([], p.columns, "measure", "value").withColumn("layer", F.lit(layer))
            out = rows if out is None else out.unionByName(rows)
        return out

    silver = star.silver
    rows = (
        measures("bronze", raw.sales_details, "sls_sales", raw.cust_info, raw.prd_info)
        .unionByName(measures("silver", silver.sales, "sls_sales", silver.customers, silver.products))
        .unionByName(measures("gold", star.fact(), "sales_amount", star.dim_customers, star.dim_products))
    )
    pivoted = rows.groupBy("measure").pivot("layer", ["bronze", "silver", "gold"]).agg(F.first("value"))
    return pivoted.select(
        "measure",
        F.col("bronze").cast("long").alias("bronze_value"),
        F.col("silver").cast("long").alias("silver_value"),
        F.col("gold").cast("long").alias("gold_value"),
    ).orderBy("measure")
