"""Arithmetic with the warehouse's integer semantics.

Integer division and integer means truncate toward zero; percentages are
rounded to two decimals with halves away from zero, computed exactly in
integers so that no binary-float tie can flip the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ColumnOrName, _col


def int_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a div b`` truncated toward zero; NULL when ``b`` is 0 or either is NULL."""
    a, b = _col(a), _col(b)
    return F.when(b != 0, F.call_function("div", a.cast("long"), b.cast("long")))


def int_mean(c: ColumnOrName) -> Column:
    """Aggregate: integer mean of the non-NULL values, truncated toward zero."""
    c = _col(c)
    return int_div(F.sum(c.cast("long")), F.count(c))


def long_sum(c: ColumnOrName) -> Column:
    """Aggregate: 64-bit sum that skips NULLs and is NULL when all are NULL."""
    return F.sum(_col(c).cast("long"))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """100 * part / total rounded to 2 decimals, halves away from zero.

    NULL when ``total`` is 0 or NULL. Computed as
    ``sign * ((20000 * |part| + |total|) div (2 * |total|)) / 100`` in
    38-digit decimals, so that large sums cannot overflow.
    """
    p = _col(part).cast("decimal(38,0)")
    t = _col(total).cast("decimal(38,0)")
    hundredths = F.call_function(
        "div", F.abs(p) * F.lit(20000) + F.abs(t), F.abs(t) * F.lit(2)
    )
    sign = F.when((p < 0) != (t < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(t != 0, (sign * hundredths).cast("double") / F.lit(100.0))
