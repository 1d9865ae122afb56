"""Helpers that several test modules import."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

EXTRACT_NAMES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


def duck(source_dir: str):
    """A DuckDB connection with the six extracts registered as views."""
    import duckdb

    con = duckdb.connect()
    for name in EXTRACT_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'")
    return con


def write_extracts(spark: SparkSession, folder: Path, frames: dict) -> str:
    """Writes DataFrames as the six Parquet extracts into ``folder``; returns its path."""
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
    return str(folder)
