"""Column helpers shared by the operators that run on Spark's own functions only."""

from __future__ import annotations

import string

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpointed

# Rows that may be broadcast: a few tens of MB of narrow rows.
BROADCAST_ROWS = 500_000


def broadcast_if_small(
    df: DataFrame, rows: int = BROADCAST_ROWS, keep: Callable[[DataFrame], DataFrame] = checkpointed
) -> DataFrame:
    """``df``, computed once by ``keep``, and marked for broadcast if it has at most ``rows`` rows; else Spark picks the join."""
    df = keep(df)
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, separators: str) -> Column:
    """The non-empty parts of a non-NULL text between runs of the characters in a regular-expression class."""
    return F.array_remove(F.split(text, f"[{separators}]+"), "")


def text_of(column: str = "text") -> Column:
    """A text column with NULL as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, even where ``body`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
