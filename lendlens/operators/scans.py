"""Snapshot scans and set helpers used by the lending jobs and by ad-hoc analysis.

Filters are written on the raw date column, so Catalyst pushes them into the
Parquet scan and prunes date partitions of tables written partitioned by date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import lit_date


def scan_snapshot(df: DataFrame, date_col: str, start: dt.date | str, end: dt.date | str | None = None) -> DataFrame:
    """Rows of one snapshot date (``end`` omitted) or of a date range, both ends included."""
    c = F.col(date_col)
    return df.where(c == lit_date(start)) if end is None else df.where(c.between(lit_date(start), lit_date(end)))


def scan_month_ends(df: DataFrame, date_col: str, start: dt.date | str, as_of: dt.date | str) -> DataFrame:
    """Month-end snapshots from ``start`` to ``as_of`` plus the as-of day itself."""
    c = F.col(date_col)
    return df.where(c.between(lit_date(start), lit_date(as_of)) & ((c == F.last_day(c)) | (c == lit_date(as_of))))


def scan_latest_snapshot(df: DataFrame, date_col: str) -> DataFrame:
    """Rows of the newest snapshot date: a join to the one-row maximum, broadcast."""
    latest = df.agg(F.max(date_col).alias(date_col))
    return df.join(F.broadcast(latest), [date_col], "inner")


def stack_shards(shards: Mapping[str, DataFrame], label_col: str = "shard") -> DataFrame:
    """Stack dated or per-run shards by column name, tagging each with its label; missing columns become null."""
    frames = [df.withColumn(label_col, F.lit(label)) for label, df in shards.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Set union by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def not_in(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """SQL ``key NOT IN (SELECT right_key FROM right)``: a null on the right empties the result,
    and rows whose own key is null never pass.  Planned as an anti join plus a one-row flag."""
    rk = right_key or key
    keys = right.select(F.col(rk).alias("_k"))
    has_null = keys.agg(F.max(F.col("_k").isNull().cast("int")).alias("_has_null"))
    kept = left.where(F.col(key).isNotNull()).join(keys.where(F.col("_k").isNotNull()),
                                                   F.col(key) == F.col("_k"), "left_anti")
    return kept.crossJoin(F.broadcast(has_null)).where(F.coalesce(F.col("_has_null"), F.lit(0)) == 0).drop("_has_null")
