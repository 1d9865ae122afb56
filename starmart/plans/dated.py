"""A dated star: every sale keeps the customer and product version in force on its order date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import fold
from starmart.plans.history import customer_history
from starmart.plans.loads import LoadRejected
from starmart.plans.silver import silver_categories, silver_products, silver_sales
from starmart.sources.extracts import Extracts
from starmart.sources.warehouse import Warehouse

CUSTOMERS, PRODUCTS, SALES = "dated_customers", "dated_products", "dated_sales"


def _with_spans(versions: DataFrame, key: str) -> DataFrame:
    """Adds when the next version starts and whether a version is the first, which also holds for any earlier date."""
    in_time = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    return versions.withColumn("next_from", F.lead("valid_from").over(in_time)).withColumn(
        "is_first", F.row_number().over(in_time) == 1
    )


def customer_versions(raw_customers: DataFrame) -> DataFrame:
    """The customer history, one row per ``customer_id`` and ``valid_from``."""
    return _with_spans(customer_history(raw_customers).drop("valid_to"), "customer_id")


def product_versions(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Silver product versions with their category, one row per ``product_number`` and ``valid_from``.

    Numbers are in their comparison form. Of versions that start together, the greatest id counts.
    """
    versions = products.where(F.col("prd_key").isNotNull()).groupBy(
        fold("prd_key").alias("product_number"), F.col("prd_start_dt").alias("valid_from")
    ).agg(F.max(F.struct("prd_id", "prd_cost", "cat_id")).alias("v"))
    names = categories.select(fold("id").alias("_id"), F.col("cat").alias("category"))
    named = versions.join(names, fold("v.cat_id") == F.col("_id"), "left").select(
        "product_number", "valid_from", F.col("v.prd_id").alias("product_id"), F.col("v.prd_cost").alias("cost"), "category"
    )
    return _with_spans(named, "product_number")


def _in_force(day: Column, version: str) -> Column:
    """True for one version per key: the one in force on ``day``, or the latest where that is NULL."""
    since, until = F.col(f"{version}.valid_from"), F.col(f"{version}.next_from")
    return (until.isNull() | (day < until)) & (F.col(f"{version}.is_first") | day.isNull() | (since <= day))


def load_dated_gold(warehouse: Warehouse, raw: Extracts) -> DataFrame:
    """Rebuilds the dated customer, product and sales tables of gold and returns the sales with their versions' values.

    The sales table refers to a version by its key and start. All three tables
    change in one step, and only if the sales table has as many rows as the extract.
    """
    built = {
        CUSTOMERS: customer_versions(raw.cust_info),
        PRODUCTS: product_versions(silver_products(raw.prd_info), silver_categories(raw.px_cat)),
    }
    parts = {name: warehouse.stage("gold", name, table)[0] for name, table in built.items()}
    customers, products = (warehouse.read_version("gold", name, parts[name]) for name in built)
    day = F.col("s.sls_order_dt")
    lines = (
        silver_sales(raw.sales_details).alias("s")
        .join(customers.alias("c"), (F.col("s.sls_cust_id") == F.col("c.customer_id")) & _in_force(day, "c"), "left")
        .join(products.alias("p"), (fold("s.sls_prd_key") == F.col("p.product_number")) & _in_force(day, "p"), "left")
        .select(
            F.col("s.sls_ord_num").alias("order_number"), day.alias("order_date"),
            F.col("s.sls_sales").alias("sales_amount"), F.col("s.sls_quantity").alias("quantity"),
            "c.customer_id", F.col("c.valid_from").alias("customer_valid_from"),
            "p.product_number", F.col("p.valid_from").alias("product_valid_from"),
        )
    )
    parts[SALES], seen = warehouse.stage("gold", SALES, lines)
    expected = raw.sales_details.count()
    if seen["rows"] != expected:
        raise LoadRejected(f"gold load rejected: {seen['rows']} dated sales rows for {expected} sales lines")
    warehouse.publish("gold", parts)
    return dated_sales(warehouse)


def dated_sales(warehouse: Warehouse) -> DataFrame:
    """The stored dated sales with the values of their customer and product versions."""
    sales, customers, products = (warehouse.read("gold", name).alias(name) for name in (SALES, CUSTOMERS, PRODUCTS))

    def refers(key: str, start: str, table: str) -> Column:
        return (F.col(f"{SALES}.{key}") == F.col(f"{table}.{key}")) & F.col(start).eqNullSafe(F.col(f"{table}.valid_from"))

    joined = sales.join(customers, refers("customer_id", "customer_valid_from", CUSTOMERS), "left").join(
        products, refers("product_number", "product_valid_from", PRODUCTS), "left"
    )
    return joined.select(
        "order_number", "order_date", "sales_amount", "quantity", f"{SALES}.customer_id", "customer_valid_from",
        "marital_status", "product_id", "cost", "category",
    )
