"""Integrity checks that stand in for database constraints.

Parquet tables enforce no primary, unique, not-null or foreign keys. Each
check returns a DataFrame of violations (empty when the table is valid); a
loader evaluates them before it overwrites anything. ``require`` embeds a
check into a plan instead, failing the job when a row violates it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import char_length


def require(df: DataFrame, ok: Column, message: str) -> DataFrame:
    """Fails the job on the first row where ``ok`` is false; otherwise passes rows through.

    Written as a filter so that column pruning cannot remove it.
    """
    return df.where(F.when(~F.coalesce(ok, F.lit(False)), F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or held by more than one row: (table_name, key_value, row_count)."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))
    return bad.select(F.lit(table_name).alias("table_name"), "key_value", "row_count")


def check_unique(df: DataFrame, key: Column, table_name: str) -> DataFrame:
    """Non-NULL values of ``key`` held by more than one row: (table_name, key_value, row_count)."""
    counts = df.where(key.isNotNull()).groupBy(key.cast("string").alias("key_value")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return counts.where(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"), "key_value", "row_count"
    )


def check_not_null(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """Columns with NULLs: (table_name, column_name, null_count), one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column_name", "null_count")
    return stacked.where(F.col("null_count") > 0).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("long")
    )


def check_foreign_key(child: DataFrame, key: str, parent: DataFrame, parent_key: str, key_name: str) -> DataFrame:
    """Non-NULL child keys absent from the parent: (key_name, key_value, row_count).

    The child is reduced to one row per key value before the anti join.
    """
    per_key = child.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    parents = parent.select(F.col(parent_key).alias("key_value")).where(F.col("key_value").isNotNull())
    missing = per_key.join(parents, "key_value", "left_anti")
    return missing.select(F.lit(key_name).alias("key_name"), "key_value", "row_count")


def check_max_length(df: DataFrame, columns: Sequence[str], table_name: str, width: int) -> DataFrame:
    """Text columns with values longer than ``width`` characters.

    (table_name, column_name, too_long, max_length), one pass over ``df``.
    """
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, too_long bigint, max_length int"
        )
    aggs = []
    for c in columns:
        n = char_length(F.col(c))
        aggs.append(
            F.struct(
                F.count_if(n > width).alias("too_long"),
                F.max(F.when(n > width, n)).alias("max_length"),
            ).alias(c)
        )
    stacked = df.agg(*aggs).unpivot([], list(columns), "column_name", "v")
    return stacked.where(F.col("v.too_long") > 0).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("v.too_long").cast("long").alias("too_long"),
        F.col("v.max_length").cast("int").alias("max_length"),
    )


def row_too_wide(columns: Sequence[str], width: int) -> Column:
    """True when any of ``columns`` holds text longer than ``width`` characters."""
    if not columns:
        return F.lit(False)
    return F.greatest(*[F.coalesce(char_length(F.col(c)), F.lit(0)) for c in columns], F.lit(0)) > width
