"""Dense surrogate keys 1..N without a single-task global row_number.

Parquet tables have no identity columns, and ``row_number`` over an
unpartitioned window funnels every row through one task. Instead rows are
numbered inside their partitions with ``monotonically_increasing_id`` (the
partition index sits in the upper 31 bits, the position in the lower 33),
partition sizes are counted, and each partition's running offset is added.
The offset table has one row per partition, so broadcasting it is bounded by
the partition count, not by the data.

Ordered keys sort globally first (a range shuffle whose sampled boundaries
split even a hot leading value) and are checkpointed before counting, so the
numbering cannot change between the counting pass and the final pass, even if
executors are lost and tasks rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

_POS = "_pos"
_PART = "_part"
_LOW_BITS = 33


def _add_offsets(numbered: DataFrame, key_name: str, columns: Sequence[str]) -> DataFrame:
    part = F.shiftright(F.col(_POS), _LOW_BITS)
    counts = numbered.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(_PART).alias("_offset_part"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    joined = numbered.join(F.broadcast(offsets), part == F.col("_offset_part"))
    within = F.col(_POS) - F.shiftleft(part, _LOW_BITS)
    key = (F.col("_offset") + within + F.lit(1)).cast("long")
    return joined.select(key.alias(key_name), *columns)


def assign_ordered_keys(df: DataFrame, key_name: str, order: Sequence[Column | str]) -> DataFrame:
    """Adds ``key_name`` = 1..N in ``order`` as the first column.

    ``order`` should be a total order over distinct rows; rows equal on it get
    consecutive keys in an unspecified order. The sorted, numbered rows are
    checkpointed (an eager job) into the session's checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    numbered = df.orderBy(*order).withColumn(_POS, F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    return _add_offsets(numbered, key_name, df.columns)


def assign_scan_keys(df: DataFrame, key_name: str) -> DataFrame:
    """Adds ``key_name`` = 1..N in no particular order, without any shuffle of ``df``.

    ``df`` must produce its rows in a repeatable order within each partition,
    as a file scan followed by row-wise projections and filters does; number
    rows before any shuffle. Only the per-partition counts are aggregated.
    """
    numbered = df.withColumn(_POS, F.monotonically_increasing_id())
    return _add_offsets(numbered, key_name, df.columns)


def _before(col: Column, value) -> tuple[Column, Column]:
    """(col sorts before value, col equals value) in ascending order with NULLs first."""
    if value is None:
        return F.lit(False), col.isNull()
    return col.isNull() | (col < F.lit(value)), col.eqNullSafe(F.lit(value))


def dense_keys_of(rows: DataFrame, order: Sequence[str], picked: Sequence[tuple]) -> list[int]:
    """The keys ``assign_ordered_keys(rows, ..., order)`` would give the ``picked`` rows.

    ``order`` names columns sorted ascending with NULLs first, forming a total
    order; each picked tuple holds one row's values of those columns. A key
    is 1 + the number of rows ordered before it, so a handful of keys cost one
    aggregation over ``rows`` instead of a global sort. Meant for a bounded
    number of picks (a top-k report).
    """
    if not picked:
        return []
    counts = []
    for i, values in enumerate(picked):
        cond, equal_so_far = None, F.lit(True)
        for name, value in zip(order, values, strict=True):
            before, equal = _before(F.col(name), value)
            term = equal_so_far & before
            cond = term if cond is None else cond | term
            equal_so_far = equal_so_far & equal
        counts.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_k{i}"))
    row = rows.agg(*counts).first()
    return [int(row[f"_k{i}"]) + 1 for i in range(len(picked))]
