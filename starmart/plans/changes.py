"""What a reload changed: the rows that two stored versions of a table don't share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.warehouse import State, Warehouse


class ChangesIncomplete(RuntimeError):
    """The old version plus the changes does not give the new version."""


def compare_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` whose row was inserted, updated or deleted from ``old`` to ``new``.

    Both need the same columns, and ``key`` must be unique and never NULL in
    each. ``changed_columns`` names an update's differing columns in table
    order, joined by commas; ``row`` holds the new values, NULL for a delete.
    NULL equals NULL; case and spaces count.
    """
    if old.columns != new.columns:
        raise ValueError(f"the versions have different columns: {old.columns} and {new.columns}")
    values = [name for name in new.columns if name != key]
    before = old.select(F.col(key).alias("_old_key"), F.struct(*old.columns).alias("_old"))
    after = new.select(F.col(key).alias("_new_key"), F.struct(*new.columns).alias("row"))
    both = before.join(after, F.col("_old_key") == F.col("_new_key"), "full")
    differs = [F.when(~F.col("_old")[name].eqNullSafe(F.col("row")[name]), F.lit(name)) for name in values]
    change = (
        F.when(F.col("_old_key").isNull(), "insert")
        .when(F.col("_new_key").isNull(), "delete")
        .when(F.concat_ws(",", *differs) != "", "update")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        F.coalesce("_new_key", "_old_key").alias(key),
        "change",
        F.when(F.col("change") == "update", F.concat_ws(",", *differs)).alias("changed_columns"),
        "row",
    )


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The new version: ``old`` with the rows of ``changes`` inserted, replaced or left out."""
    kept = old.join(changes.select(key), key, "left_anti").select(*old.columns)
    return kept.unionByName(changes.where("change <> 'delete'").select("row.*"))


def _fingerprint(rows: DataFrame) -> tuple:
    """Row count and sums of two hashes, equal for equal rows in any order."""
    hashes = [F.xxhash64(F.lit(seed), *[F.struct(F.col(c).isNull(), F.col(c)) for c in rows.columns]) for seed in (1, 2)]
    return tuple(rows.agg(F.count(F.lit(1)), *[F.sum(h.cast("decimal(38,0)")) for h in hashes]).first())


def table_changes(warehouse: Warehouse, layer: str, table: str, key: str, before: State, after: State) -> DataFrame:
    """Stores what changed in a table between two states of the warehouse as ``<table>_changes`` and returns it.

    Parts that both versions hold are not read: with a unique key, their rows
    are the same in both. Before the changes are published, the old version
    plus the stored changes must equal the new one.
    """
    parts = [warehouse.paths(state, layer)[table] for state in (before, after)]
    schema = warehouse.read(layer, table, after).schema

    def only_in(own: list[str], other: list[str]) -> DataFrame:
        paths = [path for path in own if path not in other]
        return warehouse.spark.read.parquet(*paths) if paths else warehouse.spark.createDataFrame([], schema)

    old, new = only_in(parts[0], parts[1]), only_in(parts[1], parts[0])
    stored = f"{table}_changes"
    part, _ = warehouse.stage(layer, stored, compare_rows(old, new, key))
    changes = warehouse.read_version(layer, stored, part)
    if _fingerprint(apply_changes(old, changes, key)) != _fingerprint(new):
        raise ChangesIncomplete(f"{layer}.{table}: the old version plus the changes does not give the new one; is {key} unique?")
    warehouse.publish(layer, {stored: part})
    return changes
