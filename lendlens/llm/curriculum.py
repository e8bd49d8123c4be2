"""A training mix whose source weights change over time.

Each source has a weight schedule over training time 0 to 1.  The integral of the
schedule is the source's share of all words, up to a limit of passes over the source.  A
document's place among the words of its source is a share of the source's demand; inverting the
integral at that share gives the time at which the document is due.  Sorting by that
time gives the training order.

The words before a document are summed in two steps, over ranges of a hash order and inside
each range, so that a source with a third of all documents is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lendlens.llm.shared import bound, stored, table

Schedule = Sequence[tuple[float, float]]
MOST_PASSES = 3
_RANGE_BITS = 12
_SEGMENT = "array<struct<low: double, high: double, start: double, length: double, first: double, last: double>>"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def area(schedule: Schedule) -> float:
    """Integral of a piecewise linear schedule of (time, weight) knots."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False))


def targets(sizes: Mapping, schedules: Mapping[object, Schedule], most_passes: float = MOST_PASSES) -> dict:
    """Words wanted from each source: all words shared by weight, none above ``most_passes`` times the source's own words."""
    weights = {s: area(schedules[s]) for s in sizes}
    wanted, left, open_ = {}, float(sum(sizes.values())), {s for s in sizes if weights[s] > 0}
    while open_:
        unit = left / sum(weights[s] for s in open_)
        above = {s for s in open_ if unit * weights[s] > most_passes * sizes[s]}
        if not above:
            wanted |= {s: unit * weights[s] for s in open_}
            break
        wanted |= {s: float(most_passes * sizes[s]) for s in above}
        left -= sum(wanted[s] for s in above)
        open_ -= above
    return {s: wanted.get(s, 0.0) for s in sizes}


def _segments(schedule: Schedule) -> list[tuple]:
    """The schedule's linear pieces, with the share of the integral before and after each."""
    pieces, low, total = [], 0.0, area(schedule)
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False):
        share = (t1 - t0) * (w0 + w1) / 2 / total if total else 0.0
        if share:
            pieces.append((low, low + share, float(t0), float(t1 - t0), float(w0), float(w1)))
            low += share
    return pieces


def _time_of(share: Column, segments: Column) -> Column:
    """The time by which the given share of a source's demand has been met."""

    def inside(at: Column) -> Column:
        part = F.least(F.greatest((share - at["low"]) / (at["high"] - at["low"]), F.lit(0.0)), F.lit(1.0))
        rise = at["last"] - at["first"]
        curved = (F.sqrt(at["first"] ** 2 + rise * (at["first"] + at["last"]) * part) - at["first"]) / F.nullif(rise, F.lit(0.0))
        return at["start"] + at["length"] * F.when(rise == 0, part).otherwise(curved)

    return bound(F.coalesce(F.get(F.filter(segments, lambda s: s["high"] >= share), F.lit(0)), F.get(segments, F.size(segments) - 1)), inside)


def curriculum(documents: DataFrame, schedules: Mapping[object, Schedule], most_passes: int = MOST_PASSES) -> DataFrame:
    """The input rows with ``source_size``, ``target`` and ``visits``, the times at which training reads the document.

    ``documents`` needs ``doc_id``, ``source`` and ``size`` (words); other columns stay.  A visit has a ``time`` and the number
    of ``words`` read then.  Only the last pass over a source can end inside a document, so each source's words add up
    to its target.  Documents without words are visited once.  ``schedules`` has the (time, weight) knots of each source; null is
    a source like any other.  Rows that repeat are separate documents.  The order inside a source is a hash order, the same on each run.
    """
    spark = documents.sparkSession
    sizes = {r["source"]: r["size"] for r in documents.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    wanted = targets(sizes, schedules, most_passes)
    sources = spark.createDataFrame(
        [(s, int(sizes[s]), float(wanted[s]), _segments(schedules[s])) for s in sizes], f"_source string, source_size long, target double, _segments {_SEGMENT}")

    order = F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.lit("order"))
    ranged = documents.withColumns({"_order": order, "_range": F.shiftrightunsigned(order, 64 - _RANGE_BITS).cast("int"), "_name": F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))})
    before = ranged.groupBy("_name", "_range").agg(F.sum("size").alias("_words")).select(
        "_name", "_range", F.coalesce(F.sum("_words").over(W.partitionBy("_name").orderBy("_range").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    inside = W.partitionBy("_name", "_range").orderBy("_order", "doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    placed = (
        ranged.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(before, ["_name", "_range"])
        .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_start", F.col("_before") + F.col("_inside"))
    )

    def visit(number: Column) -> Column:
        start = number * F.col("source_size") + F.col("_start")
        read = F.greatest(F.least(F.round("target").cast("long") - start, F.col("size")), F.lit(0).cast("long"))
        share = F.coalesce((start + read / 2) / F.nullif("target", F.lit(0.0)), F.lit(0.0))
        return F.struct(F.coalesce(bound(share, lambda s: _time_of(s, F.col("_segments"))), F.lit(0.0)).alias("time"), read.alias("words"))

    visits = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_passes)), visit), lambda v: v["words"] > 0)
    visits = F.when(F.col("size") == 0, F.array(visit(F.lit(0)))).otherwise(visits)
    return placed.withColumn("visits", visits).select(*documents.columns, "source_size", "target", "visits")


def ramped(sources: Sequence[str | None]) -> dict:
    """Schedules of weight 1, 2, 3, 1, ... for sources in code point order, null last; every other source fades while the rest grow."""
    ordered = sorted(s for s in sources if s is not None) + [None] * (None in sources)
    return {s: [(0.0, (k % 3 + 1) * (1.5 - k % 2)), (1.0, (k % 3 + 1) * (0.5 + k % 2))] for k, s in enumerate(ordered)}


def _sources(documents: DataFrame) -> list[str | None]:
    return [r[0] for r in documents.select("source").distinct().collect()]


def build_curriculum(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from every document, in the order of their first use."""
    sized = stored(table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = curriculum(sized, ramped(_sources(sized)))
    return mixed.select(
        "doc_id", "size", "source_size", "target", F.aggregate("visits", F.lit(0).cast("long"), lambda n, v: n + v["words"]).alias("taken"),
        F.get("visits", F.lit(0))["time"].alias("first_time")).orderBy(F.col("first_time").asc_nulls_last(), "doc_id")
