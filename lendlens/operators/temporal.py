"""Joins in time: rows inside spans, the last event before a row, and running totals up to a row's own date.

A key's history is cut into slices of time, and slices are part of the join key.  A customer with a tenth of all events is
then spread over as many tasks as they have slices, each large table is read once, and no pairs
form that lie far apart in time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.store import materialize

# Points and pieces of spans that a task of a join in time is dealt on average, however large the tables are.
ROWS_PER_TASK = 600_000


def _day(df: DataFrame, column: str) -> Column:
    """Days since 1970 of a date or (UTC) timestamp column."""
    c = F.col(column)
    return F.unix_date(c) if isinstance(df.schema[column].dataType, T.DateType) else F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(86_400_000_000)).cast("int")


def interval_join(points: DataFrame, spans: DataFrame, key: str, at: str, start: str | None, end: str | None, slice_days: int = 7,
                  once: Sequence[str] = ()) -> DataFrame:
    """Each point with every span of its key that holds it, both ends included; columns as of ``points.join(spans, key)``.

    ``start=None`` or ``end=None`` leaves the spans open on that side.  Points and spans with a null key or time match nothing.
    Of pairs that are equal in the columns ``once`` (with ``key`` and ``at`` among them), one is returned.
    The spans, the smaller side, are cut to the time that the points cover and stored.  Cut spans take many times the room that
    Spark expects of them, so both sides are dealt out by key and slice: no task and no driver holds all spans.  For large tables the number
    of tasks follows the number of rows; Spark would merge tasks by compressed size, which says little about the memory that they need.
    """
    slice_of = lambda df, name: F.floor(_day(df, name) / F.lit(slice_days)).cast("int")
    inside = F.lit(True) if start is None else F.col(at) >= F.col(start)
    inside = inside if end is None else inside & (F.col(at) <= F.col(end))
    points_ = points.withColumn("_slice", slice_of(points, at)).where(F.col(key).isNotNull() & F.col("_slice").isNotNull())
    low, high, held = points_.agg(F.coalesce(F.min("_slice"), F.lit(0)), F.coalesce(F.max("_slice"), F.lit(-1)), F.count(F.lit(1))).first()
    first = F.lit(low) if start is None else F.when(F.col(start).isNotNull(), F.greatest(slice_of(spans, start), F.lit(low)))
    last = F.lit(high) if end is None else F.when(F.col(end).isNotNull(), F.least(slice_of(spans, end), F.lit(high)))
    spans_ = materialize(spans.withColumns({"_first": first, "_last": last}).where(F.col(key).isNotNull() & (F.col("_first") <= F.col("_last"))))
    pieces = spans_.agg(F.sum(F.col("_last") - F.col("_first") + 1)).first()[0] or 0
    cut = spans_.withColumn("_slice", F.explode(F.sequence("_first", "_last"))).drop("_first", "_last")
    if held + pieces > ROWS_PER_TASK * points.sparkSession.sparkContext.defaultParallelism:
        tasks = math.ceil((held + pieces) / ROWS_PER_TASK)
        points_, cut = points_.repartition(tasks, key, "_slice"), cut.repartition(tasks, key, "_slice")
    pairs = points_.join(cut.hint("merge"), [key, "_slice"]).where(inside)
    # With the slice among the columns, equal pairs already share a partition and are not dealt out again.
    return (pairs.dropDuplicates([*once, "_slice"]) if once else pairs).drop("_slice")


def last_before(rows: DataFrame, events: DataFrame, key: str, at: str, event_at: str, order: Sequence[str] = (), slice_days: int = 30) -> DataFrame:
    """``rows`` with ``last``: the newest event of their key at or before ``at``, as a struct; null if there is none.

    Of events at the same time, the smallest by ``order`` and then by the other columns counts.  The value is carried over a slice's own rows, and from the last event of each slice to the
    later ones, so rows and events never form pairs.
    """
    known = F.col(key).isNotNull()
    time = lambda name: F.unix_micros(F.col(name).cast("timestamp"))
    event = F.struct(*order, *(c for c in events.columns if c not in order))
    slice_of = lambda df, name: F.floor(_day(df, name) / F.lit(slice_days)).cast("int").alias("_slice")
    happened = events.where(known & F.col(event_at).isNotNull()).select(F.col(key).alias("_key"), slice_of(events, event_at), time(event_at).alias("_time"), event.alias("_event"))
    asked = rows.where(known & F.col(at).isNotNull()).select(F.col(key).alias("_key"), slice_of(rows, at), time(at).alias("_time"), F.struct(*rows.columns).alias("_row"))

    in_slice = Window.partitionBy("_key", "_slice").orderBy("_time", F.col("_row").isNotNull(), F.col("_event").desc())
    both = happened.unionByName(asked, allowMissingColumns=True)
    own = both.withColumn("_own", F.last("_event", ignorenulls=True).over(in_slice)).where("_row is not null").drop("_event")

    closing = happened.groupBy("_key", "_slice").agg(F.min(F.struct((-F.col("_time")).alias("t"), "_event")).alias("_closing")).select("_key", "_slice", "_closing._event")
    slices = closing.unionByName(asked.select("_key", "_slice").distinct(), allowMissingColumns=True).groupBy("_key", "_slice").agg(F.first("_event", ignorenulls=True).alias("_event"))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.withColumn("_carried", F.last("_event", ignorenulls=True).over(earlier)).drop("_event")
    found = own.join(carried, ["_key", "_slice"]).select("_row.*", F.coalesce("_own", "_carried").alias("last"))
    return found.unionByName(rows.where(~known | F.col(at).isNull()), allowMissingColumns=True)


def running_before(rows: DataFrame, daily: DataFrame, key: str, day: str, measures: Mapping[str, Callable[[Column], Column]], windows: Sequence[int | None] = (None,)) -> DataFrame:
    """``rows`` with each measure of ``daily`` over the days strictly before the row's own ``day``.

    ``daily`` has ``key``, ``day`` and the measures, a bounded number of rows per key and day; ``measures`` names their aggregate functions.  A window of ``n`` days
    gives ``<measure>_<n>d``; ``None`` looks back over everything and gives ``<measure>_before``.  Days without any row give null.  Later rows never change a result.
    """
    number = lambda df: _day(df, day).alias("_day")
    before = daily.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), number(daily), *measures)
    asked = rows.select(F.col(key).alias("_key"), number(rows), F.struct(*rows.columns).alias("_row"))
    ordered = Window.partitionBy("_key").orderBy("_day")
    found = {}
    for days in windows:
        frame = ordered.rangeBetween(Window.unboundedPreceding if days is None else -days, -1)
        found |= {f"{name}_{'before' if days is None else f'{days}d'}": use(F.col(name)).over(frame) for name, use in measures.items()}
    return before.unionByName(asked, allowMissingColumns=True).withColumns(found).where("_row is not null").select("_row.*", *found)
