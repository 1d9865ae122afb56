"""Row selection and analytic operators.

``keep_latest`` deduplicates with an aggregation rather than a ranking
window: ``max`` over a struct led by the ordering column is combined
map-side, so a key holding a large share of the rows never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keeps one row per ``keys``: the one with the greatest ``order_col``.

    A NULL ``order_col`` loses to any value. Ties are broken by the remaining
    columns (largest wins), so the choice is deterministic. Runs as a partial
    plus final aggregation.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    best = F.max(F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order_col, *rest]]).select(
        *df.columns
    )


def next_start_minus_one(start: Column, partition: Sequence[Column], tiebreak: Sequence[Column]) -> Column:
    """The day before the next start within ``partition``; NULL for the last one."""
    w = Window.partitionBy(*partition).orderBy(start, *tiebreak)
    return F.date_sub(F.lead(start).over(w).cast("date"), 1)


def share_of_total(df: DataFrame, value_col: str, total_name: str) -> DataFrame:
    """Adds the sum of ``value_col`` over all rows of ``df`` as ``total_name``.

    Meant for already aggregated rows: the whole-table frame runs in one task.
    """
    return df.withColumn(total_name, F.sum(value_col).over(Window.partitionBy()))


def running_total(df: DataFrame, order_col: str, value_col: str, name: str) -> DataFrame:
    """Cumulative sum in ``order_col`` order; peers share a value (RANGE frame).

    Meant for already aggregated rows: the unpartitioned frame runs in one task.
    """
    w = Window.orderBy(order_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value_col).over(w))


def running_int_mean(df: DataFrame, order_col: str, value_col: str, name: str) -> DataFrame:
    """Cumulative integer mean (NULLs skipped, truncated toward zero) in ``order_col`` order."""
    w = Window.orderBy(order_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    s = F.sum(F.col(value_col).cast("long")).over(w)
    n = F.count(value_col).over(w)
    return df.withColumn(name, F.when(n > 0, F.call_function("div", s, n)))


def top_k(df: DataFrame, k: int, value_col: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``value_col`` (NULL last); ties at the cut are not kept."""
    return df.orderBy(F.col(value_col).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tiebreak]).limit(k)


def top_k_per_group(
    df: DataFrame, k: int, group: Sequence[str], value_col: str, rank_name: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """The ``k`` rows with the largest ``value_col`` in each group, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(
        F.col(value_col).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tiebreak]
    )
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def stack_measures(frames: Sequence[DataFrame], name_col: str, value_col: str, value_type: str = "long") -> DataFrame:
    """Stacks one-row aggregates into (name, value) rows, one per column.

    Each input is a single-row aggregation (one scan of its table); the
    column names become the measure names.
    """
    out = None
    for df in frames:
        rows = df.unpivot([], df.columns, name_col, value_col).select(
            name_col, F.col(value_col).cast(value_type).alias(value_col)
        )
        out = rows if out is None else out.unionByName(rows)
    return out
