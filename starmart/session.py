"""Session helpers: where durable intermediate data goes.

Jobs cut long lineages with reliable checkpoints. The checkpoint folder is the
one the cluster names in ``spark.checkpoint.dir``; only when that is unset do
we fall back to a folder inside the session's warehouse directory, which is
shared storage on a cluster.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, configuring the SparkContext if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and read from the session's checkpoint folder from then on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


class PassingTables:
    """Tables that a computation needs only in passing: stored as Parquet, and removed by it instead of staying like checkpoints."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{checkpoint_root(spark)}/passing-{uuid.uuid4().hex}"
        self._stored: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Stores ``df`` and reads it back."""
        path = f"{self._folder}/{len(self._stored)}"
        df.write.option("compression", "zstd").parquet(path)
        self._stored.append(self._spark.read.schema(df.schema).parquet(path))
        return self._stored[-1]

    def drop(self, kept: DataFrame) -> None:
        """Removes a table that :meth:`keep` returned."""
        place = next(i for i, df in enumerate(self._stored) if df is kept)
        self._remove(f"{self._folder}/{place}")

    def drop_all(self) -> None:
        self._remove(self._folder)

    def _remove(self, folder: str) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[PassingTables]:
    """Tables that are gone at the end.

    Until then Spark also removes the shuffle files of every action once it is over, instead of whenever its
    driver next collects garbage.
    """
    tables, before = PassingTables(spark), spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield tables
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
        tables.drop_all()
