"""Date expressions.

Sales dates arrive as ``yyyymmdd`` integers. Month and year differences are
counted as calendar boundaries crossed (2020-01-31 to 2021-01-01 is 12
months), which is how the warehouse's reports measure customer lifespans.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ColumnOrName, _col


def _int_date(c: Column) -> Column:
    """The calendar date of a yyyymmdd integer, or NULL when the parts form none.

    Integer arithmetic and ``try_make_timestamp_ntz`` (NULL on an impossible
    date, whatever the ANSI setting): no string round trip, and a small
    expression that keeps whole-stage code generation within its limits.
    """
    year = F.floor(c / 10000).cast("int")
    month = (F.floor(c / 100) % 100).cast("int")
    day = (c % 100).cast("int")
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def int_to_date(c: ColumnOrName, on_invalid: str = "error") -> Column:
    """Parses a ``yyyymmdd`` integer.

    NULL, 0 and values without exactly eight digits give NULL. An eight-digit
    value that is no calendar date raises (``on_invalid="error"``) or gives
    NULL (``on_invalid="null"``). The result does not depend on ANSI mode.
    """
    c = _col(c)
    if on_invalid not in ("error", "null"):
        raise ValueError(f"on_invalid must be 'error' or 'null', not {on_invalid!r}")
    parsed = _int_date(c)
    if on_invalid == "error":
        bad = F.raise_error(F.concat(F.lit("impossible yyyymmdd date: "), c.cast("string")))
        parsed = F.coalesce(parsed, bad.cast("date"))
    return F.when(c.between(10_000_000, 99_999_999), parsed)


def impossible_int_date(c: ColumnOrName) -> Column:
    """True for an eight-digit integer that is no calendar date; false otherwise, NULL included."""
    c = _col(c)
    return F.coalesce(c.between(10_000_000, 99_999_999) & _int_date(c).isNull(), F.lit(False))


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Month boundaries crossed from ``start`` to ``end``."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def year_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Year boundaries crossed from ``start`` to ``end``."""
    return F.year(_col(end)) - F.year(_col(start))


def period_start(c: ColumnOrName, unit: str) -> Column:
    """First day of the month or year, as a date."""
    return F.trunc(_col(c), unit)


def as_date(c: ColumnOrName) -> Column:
    return _col(c).cast("date")


def date_literal(value: _dt.date | _dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value[:10])
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(value)


def timestamp_literal(value: _dt.datetime | _dt.date | str) -> Column:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")
