"""Dealing rows to tasks by their number.

Spark sizes the tasks behind a shuffle by compressed bytes. Narrow rows, such as
a key and a month, compress so well that one task then sorts and groups tens of
millions of them, and the more the larger the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task holds at a time, on average.
TASK_ROWS = 1_000_000


def deal_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` together, in as many tasks as its number of ``rows`` needs.

    What is grouped, joined or ordered by ``keys`` next needs no other shuffle of these rows.
    """
    tasks = max(-(-rows // TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)
