"""Calendar helpers as Spark Column expressions.

Month and year differences count calendar boundaries crossed (31 Jan to 1 Feb
is one month), which is how the lending reports define them and not what
``months_between`` returns.  Dates of instants are UTC dates, computed from the
epoch so the result does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_MICROS_PER_DAY = 86_400_000_000


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp (instant)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: ColumnOrName, offset_hours: int = 0) -> Column:
    """Hour of day (0-23) of an instant in the fixed zone UTC+``offset_hours``."""
    seconds = F.unix_seconds(col(ts)) + F.lit(offset_hours * 3600)
    return F.floor(F.pmod(seconds, F.lit(86_400)) / F.lit(3600)).cast("bigint")


def month_end(d: ColumnOrName) -> Column:
    return F.last_day(col(d))


def month_start(d: ColumnOrName) -> Column:
    return F.trunc(col(d), "month")


def month_label(d: ColumnOrName) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(col(d), "yyyy-MM")


def month_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Calendar months between two dates: 12 x year difference + month difference."""
    e, s = col(end), col(start)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("bigint")


def year_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Year boundaries crossed between two dates."""
    return (F.year(col(end)) - F.year(col(start))).cast("bigint")


def day_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    return F.datediff(col(end), col(start)).cast("bigint")


def shift_months(d: ColumnOrName, n: int | Column) -> Column:
    """Add calendar months, clamping to the month's last day (31 Mar - 1 month = 28 Feb)."""
    return F.add_months(col(d), n if isinstance(n, Column) else F.lit(n))


def is_month_end(d: ColumnOrName) -> Column:
    return col(d) == F.last_day(col(d))


def week_start_monday(d: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(col(d), F.pmod(F.dayofweek(col(d)) + F.lit(5), F.lit(7)))


def lit_date(value: str | dt.date) -> Column:
    return F.lit(as_date(value))


def month_first_day(label: str) -> dt.date:
    """First day of a 'yyyy-MM' month label."""
    y, m = label.split("-")
    return dt.date(int(y), int(m), 1)


def month_last_day(label: str) -> dt.date:
    first = month_first_day(label)
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)
