"""The nightly publication: report figures from the stored gold tables, kept in one table for dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans import reports
from starmart.plans.gold import Star
from starmart.plans.loads import refresh_warehouse, stored_star
from starmart.sources.warehouse import Warehouse

# Each report's first column is its key.
PUBLISHED = (
    reports.key_metrics,
    reports.products_by_category,
    reports.avg_cost_by_category,
    reports.revenue_by_category,
    reports.items_by_country,
    reports.monthly_sales,
    reports.yearly_running_sales,
    reports.category_share,
    reports.country_share,
    reports.customer_segments,
)
TABLE = "report_figures"


def report_figures(star: Star) -> DataFrame:
    """One row per report, report row and measure: ``report_name``, ``item``, ``measure_name``, ``measure_value``."""
    def figures(report) -> DataFrame:
        rows = report(star)
        key, *measures = rows.columns
        values = rows.select(F.col(key).cast("string").alias("item"), *[F.col(m).cast("double").alias(m) for m in measures])
        named = values.unpivot("item", measures, "measure_name", "measure_value")
        return named.select(F.lit(report.__name__).alias("report_name"), "item", "measure_name", "measure_value")

    return reduce(DataFrame.unionByName, map(figures, PUBLISHED))


def publish_reports(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Refreshes the warehouse, then replaces the table of report figures; if either fails, it keeps its contents."""
    refresh_warehouse(warehouse, source_dir)
    warehouse.overwrite("gold", TABLE, report_figures(stored_star(warehouse)))
    return warehouse.read("gold", TABLE)
