"""String helpers: regex extraction with SQL null semantics, key cleaning, LIKE lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import ColumnOrName, col


def extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """First regex match group, or null when the pattern does not match."""
    return F.nullif(F.regexp_extract(col(text), pattern, group), F.lit(""))


def clean_key(text: ColumnOrName) -> Column:
    """Trim and upper-case an identifier typed by hand or by a vendor."""
    return F.upper(F.trim(col(text)))


def like_any(text: ColumnOrName, patterns: Sequence[str]) -> Column:
    """True when ``text`` matches any SQL LIKE pattern (case-sensitive); null text never matches."""
    c = col(text)
    cond = F.lit(False)
    for p in patterns:
        cond = cond | c.like(p)
    return F.coalesce(cond, F.lit(False))


def loan_id_from_link(link: ColumnOrName) -> Column:
    """Loan reference inside a reminder deep link: the text after ``dealRef=`` up to a non-alphanumeric."""
    return extract_or_null(link, r"dealRef=([A-Za-z0-9]+)")


def sort_label(c: ColumnOrName, order: Sequence[str]) -> Column:
    """Prefix a label with its rank in ``order`` ('1.new'); unlisted values rank after all listed ones."""
    x = col(c)
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), x)
    rank = F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1))
    return F.when(x.isNotNull(), F.concat(rank.cast("string"), F.lit("."), x))


def format_amount(c: ColumnOrName, decimals: int = 0, prefix: str = "Rp ") -> Column:
    """Money as text with thousands separators, e.g. 'Rp 5,000,000'."""
    return F.concat(F.lit(prefix), F.format_number(col(c).cast("double"), decimals))
