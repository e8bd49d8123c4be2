"""Ratios, banding and text-to-number parsing as Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import ColumnOrName, col


def money_sum(*amounts: str | Column) -> Column:
    """Sum of decimal(38,9) amounts that keeps all nine decimals (Spark's own sum of two such amounts rounds to eight)."""
    first, *rest = [(F.col(a) if isinstance(a, str) else a).cast("decimal(37,9)") for a in amounts]
    for amount in rest:
        first = (first + amount).cast("decimal(37,9)")
    return first.cast("decimal(38,9)")


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as double; null when den is 0 or null."""
    return F.try_divide(col(num).cast("double"), F.nullif(col(den).cast("double"), F.lit(0.0)))


def pct(num: ColumnOrName, den: ColumnOrName, digits: int | None = None) -> Column:
    """100 x num / den as double, optionally rounded; null on a zero denominator."""
    value = F.lit(100.0) * safe_ratio(num, den)
    return F.round(value, digits) if digits is not None else value


def parse_amount(text: ColumnOrName) -> Column:
    """A money amount stored as text: trimmed and parsed, null when not a number."""
    return F.trim(col(text)).try_cast("double")


def positive_or_null(x: ColumnOrName) -> Column:
    return F.when(col(x) > 0, col(x))


def band(
    x: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence,
    right_closed: bool = True,
    null_label=None,
) -> Column:
    """Label of the band holding ``x``.

    ``len(labels) == len(edges) + 1``.  With ``right_closed`` band i covers
    (edges[i-1], edges[i]]; otherwise [edges[i-1], edges[i]).  A null ``x`` gets
    ``null_label``.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one more label than edges")
    c = col(x)
    expr = F.when(c.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels):
        cond = c <= F.lit(edge) if right_closed else c < F.lit(edge)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_index(x: ColumnOrName, edges: Sequence[float], right_closed: bool = True, first: int = 0) -> Column:
    """Zero-based (or ``first``-based) index of the band holding ``x``; null for null."""
    return band(x, edges, list(range(first, first + len(edges) + 1)), right_closed).cast("bigint")


def bool_to_int(c: ColumnOrName) -> Column:
    return F.when(col(c), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, 0 when none (null conditions do not count)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def flip(x: ColumnOrName) -> Column:
    """Negate a money column stored with the opposite sign."""
    return -col(x)
