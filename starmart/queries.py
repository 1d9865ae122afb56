"""Ready-to-run jobs: each takes a SparkSession and the folder of the six extracts.

These are the entry points a scheduler or notebook calls. Each reads the
extracts, builds what it needs of the silver tables and the star lazily, and
returns the result DataFrame; nothing is collected. Loads write to a
warehouse inside the session's warehouse directory (``Warehouse.for_source``)
and return their audit rows.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import approx, behaviour, dated, history, loads, predictions, publishing, quality, reports, sketches
from starmart.plans.gold import Star
from starmart.plans.silver import (
    silver_categories as _silver_categories,
    silver_customers as _silver_customers,
    silver_demographics as _silver_demographics,
    silver_locations as _silver_locations,
    silver_products as _silver_products,
    silver_sales as _silver_sales,
)
from starmart.sources.extracts import Extracts
from starmart.sources.warehouse import Warehouse
from starmart.schemas import BRONZE, EXTRACTS, GOLD, SILVER
from starmart.session import checkpoint_root

AsOf = _dt.date | _dt.datetime | str | None


def _as_of(value: AsOf) -> _dt.datetime | None:
    if value is None or isinstance(value, _dt.datetime):
        return value
    if isinstance(value, str):
        return _dt.datetime.fromisoformat(value)
    return _dt.datetime(value.year, value.month, value.day)


def extracts(spark: SparkSession, source_dir: str) -> Extracts:
    return Extracts.read(spark, source_dir)


def star(spark: SparkSession, source_dir: str, as_of: AsOf = None, validate: bool = True) -> Star:
    """The star built lazily from the extracts in ``source_dir``."""
    return Star.build(extracts(spark, source_dir), as_of=_as_of(as_of), validate=validate)


# --- silver tables ----------------------------------------------------------------------------


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_customers(extracts(spark, source_dir).cust_info)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_products(extracts(spark, source_dir).prd_info)


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_sales(extracts(spark, source_dir).sales_details)


def silver_demographics(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return _silver_demographics(extracts(spark, source_dir).cust_az12, _as_of(as_of))


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_locations(extracts(spark, source_dir).loc_a101)


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_categories(extracts(spark, source_dir).px_cat)


# --- gold tables ------------------------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return star(spark, source_dir).dim_products_table()


def purchase_likelihood(spark: SparkSession, source_dir: str, cutoff: _dt.date = _dt.date(2024, 10, 1)) -> DataFrame:
    return predictions.purchase_likelihood(silver_sales(spark, source_dir), cutoff)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star(spark, source_dir).fact_sales()


def preview_fact_sales(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return reports.preview(star(spark, source_dir).fact_sales(), n)


def preview_dim_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return reports.preview(star(spark, source_dir).dim_customers, n)


def preview_dim_products(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return reports.preview(star(spark, source_dir).dim_products_table(), n)


def sales_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_detail(star(spark, source_dir))


# --- exploration ------------------------------------------------------------------------------


def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.distinct_countries(star(spark, source_dir))


def distinct_marital_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.distinct_marital_statuses(star(spark, source_dir))


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_hierarchy(star(spark, source_dir))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_date_range(star(spark, source_dir))


def customer_age_range(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.customer_age_range(star(spark, source_dir, as_of), as_of)


def key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.key_metrics(star(spark, source_dir))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.products_by_category(star(spark, source_dir))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.avg_cost_by_category(star(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_category(star(spark, source_dir))


def items_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.items_by_country(star(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return reports.top_customers(star(spark, source_dir), k)


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_sales(star(spark, source_dir))


def yearly_running_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yearly_running_sales(star(spark, source_dir))


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_share(star(spark, source_dir))


def country_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.country_share(star(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_segments(star(spark, source_dir))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customers_by_country(star(spark, source_dir))


def customer_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_lifecycle(star(spark, source_dir))


def product_line_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_line_performance(star(spark, source_dir))


def actively_sold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.actively_sold_products(star(spark, source_dir))


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unsold_products(star(spark, source_dir))


def moving_average_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.moving_average_price(star(spark, source_dir))


def monthly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_category_sales(star(spark, source_dir))


def subcategory_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.subcategory_share(star(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return reports.top_products(star(spark, source_dir), k)


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    return reports.top_products_per_category(star(spark, source_dir), k)


def country_category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.country_category_rollup(star(spark, source_dir))


def category_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_yoy_growth(star(spark, source_dir))


def segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.segment_revenue(star(spark, source_dir))


def sales_by_gender_and_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_gender_and_marital_status(star(spark, source_dir))


def yearly_country_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yearly_country_sales(star(spark, source_dir))


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_summary(star(spark, source_dir))


def monthly_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_order_value(star(spark, source_dir))


def shipping_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.shipping_lead_time(star(spark, source_dir))


def first_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.first_purchase_cohorts(star(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cohort_retention(star(spark, source_dir))


def days_between_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.days_between_orders(star(spark, source_dir))


# --- data quality and checks --------------------------------------------------------------------


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_primary_keys(star(spark, source_dir, validate=False))


def check_business_keys_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_business_keys_unique(star(spark, source_dir, validate=False))


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_required_columns(star(spark, source_dir, validate=False))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(star(spark, source_dir, validate=False))


def check_text_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_text_widths(extracts(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    raw = extracts(spark, source_dir)
    return quality.quality_report(raw, Star.build(raw, as_of=_as_of(as_of), validate=False), _as_of(as_of))


def unmatched_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unmatched_keys(star(spark, source_dir))


def duplicate_customer_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_customer_records(extracts(spark, source_dir))


def invalid_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.invalid_sales_dates(extracts(spark, source_dir))


def repeated_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_sales_lines(extracts(spark, source_dir))


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = extracts(spark, source_dir)
    return quality.layer_reconciliation(raw, Star.build(raw, validate=False))


# --- history --------------------------------------------------------------------------------------


def product_cost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.product_cost_changes(extracts(spark, source_dir).prd_info)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.customer_history(extracts(spark, source_dir).cust_info)


def gross_profit_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.gross_profit_by_category(star(spark, source_dir))


# --- approximate, sampled and learned -------------------------------------------------------------


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_monthly_customers(star(spark, source_dir))


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_sales_quantiles(star(spark, source_dir))


def approx_frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_frequent_products(star(spark, source_dir))


def stratified_sales_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return approx.stratified_sales_sample(extracts(spark, source_dir), fraction, seed)


def customer_spend_clusters(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    return approx.customer_spend_clusters(star(spark, source_dir), k)


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.monthly_sales_forecast(star(spark, source_dir))


# --- layer loads --------------------------------------------------------------------------------------


def _warehouse(spark: SparkSession, source_dir: str, warehouse_root: str | None) -> Warehouse:
    if warehouse_root:
        return Warehouse(spark, warehouse_root)
    return Warehouse.for_source(spark, source_dir)


def _has_layer(wh: Warehouse, layer: str) -> bool:
    return all(wh.exists(layer, name) for name in EXTRACTS)


def load_bronze(
    spark: SparkSession, source_dir: str, warehouse_root: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Loads the extracts, which are files of format ``fmt`` (parquet or csv)."""
    return loads.load_bronze(_warehouse(spark, source_dir, warehouse_root), source_dir, fmt)


def load_silver(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuilds silver from bronze, loading bronze first if this warehouse has none yet."""
    wh = _warehouse(spark, source_dir, warehouse_root)
    if not _has_layer(wh, "bronze"):
        loads.load_bronze(wh, source_dir)
    return loads.load_silver(wh)


def load_gold(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuilds gold from silver, loading the earlier layers first if this warehouse lacks them."""
    wh = _warehouse(spark, source_dir, warehouse_root)
    if not _has_layer(wh, "silver"):
        if not _has_layer(wh, "bronze"):
            loads.load_bronze(wh, source_dir)
        loads.load_silver(wh)
    return loads.load_gold(wh)


def refresh_warehouse(
    spark: SparkSession, source_dir: str, warehouse_root: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    return loads.refresh_warehouse(_warehouse(spark, source_dir, warehouse_root), source_dir, fmt)


def load_dated_gold(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return dated.load_dated_gold(_warehouse(spark, source_dir, warehouse_root), extracts(spark, source_dir))


def publish_reports(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return publishing.publish_reports(_warehouse(spark, source_dir, warehouse_root), source_dir)


# --- streaming jobs (run until caught up with the files present, then read the result) --------


def _stream_locations(spark: SparkSession, source_dir: str, job: str, warehouse_root: str | None) -> tuple[str, str]:
    """(output folder, checkpoint folder) of one streaming job; both stable across restarts."""
    wh = _warehouse(spark, source_dir, warehouse_root)
    tag = hashlib.sha1(wh.root.encode()).hexdigest()[:12]
    checkpoint = f"{checkpoint_root(spark).rstrip('/')}/starmart-streams/{tag}/{job}"
    return f"{wh.root}/streams/{job}", checkpoint


def _held_star(spark: SparkSession, source_dir: str, job: str, warehouse_root: str | None, *dimensions: str) -> Star:
    """A star whose named dimensions stay those of the job's first start, however the extracts change later."""
    wh, layer = _warehouse(spark, source_dir, warehouse_root), f"streams_{job}"
    built = star(spark, source_dir)
    if not all(wh.exists(layer, name) for name in dimensions):
        wh.publish(layer, {name: wh.stage(layer, name, getattr(built, name))[0] for name in dimensions})
    return built.hold(**{name: wh.read(layer, name) for name in dimensions})


# --- purchase behaviour ----------------------------------------------------------------------------


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.basket_size_distribution(star(spark, source_dir))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_purchase_rate(star(spark, source_dir))


def repurchase_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return behaviour.repurchase_curve(silver_sales(spark, source_dir))


def sales_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return behaviour.sales_anomalies(silver_sales(spark, source_dir))


def purchase_sequences(spark: SparkSession, source_dir: str, min_share: float = 0.02) -> DataFrame:
    return behaviour.purchase_sequences(star(spark, source_dir), min_share)


def customer_sketches(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Stores a summary of each month's buyers and answers all ranges of months from these."""
    wh = _warehouse(spark, source_dir, warehouse_root)
    sketches.store_monthly_sketches(wh, silver_sales(spark, source_dir))
    return sketches.customers_by_month_range(wh.read("gold", sketches.TABLE))
