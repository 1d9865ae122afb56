"""Text expressions.

Business keys and labels in the extracts arrive with stray spaces and mixed
case. The warehouse compares text the way its source system did: ignoring
case and trailing spaces. ``fold`` produces that comparison key; the stored
value keeps its original spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: ColumnOrName) -> Column:
    """Comparison key: upper-cased, trailing spaces removed (leading ones kept)."""
    return F.upper(F.rtrim(_col(c)))


def trim_spaces(c: ColumnOrName) -> Column:
    """Removes spaces (only spaces, not tabs) at both ends; NULL stays NULL."""
    return F.trim(_col(c))


def rest_from(c: ColumnOrName, start: int) -> Column:
    """One-based substring from ``start`` to the end of the text."""
    return F.substr(_col(c), F.lit(start))


def replace_text(c: ColumnOrName, old: str, new: str) -> Column:
    """Replaces every literal occurrence of ``old``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Removes ``prefix`` once when the text starts with it, ignoring case."""
    c = _col(c)
    starts = F.upper(F.substr(c, F.lit(1), F.lit(len(prefix)))) == prefix.upper()
    return F.when(starts, rest_from(c, len(prefix) + 1)).otherwise(c)


def char_length(c: ColumnOrName) -> Column:
    """Length in characters (code points), spaces included."""
    return F.char_length(_col(c))


def min_spelling(c: ColumnOrName) -> Column:
    """Aggregate: the smallest spelling among values sharing one fold key."""
    return F.min(_col(c))
