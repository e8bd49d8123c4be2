"""Nearest neighbour on one number, without forming pairs.

Values are sorted over ranges; inside a range the nearest candidate below and above is carried along the order, and the
outermost candidates of each range are carried on to its neighbours.  No task holds more than one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import materialize


def nearest_match(rows: DataFrame, candidates: DataFrame, group: str, value: str, name: str, within: float) -> DataFrame:
    """``rows`` with ``match``: the ``name`` of the candidate of their ``group`` whose ``value`` is nearest.

    The smallest name wins a tie.  ``match`` is null when no candidate is ``within`` reach or the row has no value.  A candidate may serve any number of rows.
    """
    named = candidates.where(F.col(name).isNotNull() & F.col(value).isNotNull()).select(group, value, F.col(name).alias("_name"))
    asked = rows.where(F.col(value).isNotNull()).select(group, value)
    points = named.unionByName(asked, allowMissingColumns=True).groupBy(group, value).agg(F.min("_name").alias("_name"))
    # Stored before use: the borders of the ranges are sampled anew whenever the plan runs.
    ranged = materialize(points.repartitionByRange(group, value).withColumn("_range", F.spark_partition_id()))
    ranged = ranged.withColumn("_here", F.when(F.col("_name").isNotNull(), F.struct(F.col(value).alias("at"), F.col("_name").alias("name"))))

    outermost = ranged.groupBy(group, "_range").agg(F.min("_here").alias("_lowest"), F.max("_here").alias("_highest"))
    ranges = Window.partitionBy(group).rowsBetween(Window.unboundedPreceding, -1)
    borders = outermost.select(
        group, "_range",
        F.last("_highest", ignorenulls=True).over(ranges.orderBy("_range")).alias("_before"),
        F.last("_lowest", ignorenulls=True).over(ranges.orderBy(F.desc("_range"))).alias("_after"))

    inside = Window.partitionBy(group, "_range").rowsBetween(Window.unboundedPreceding, 0)
    carried = ranged.withColumns({
        "_below": F.last("_here", ignorenulls=True).over(inside.orderBy(value)),
        "_above": F.last("_here", ignorenulls=True).over(inside.orderBy(F.desc(value))),
    }).join(borders, [group, "_range"])
    both = F.array_compact(F.array(F.coalesce("_below", "_before"), F.coalesce("_above", "_after")))
    best = F.array_min(F.transform(both, lambda c: F.struct(F.abs(c["at"] - F.col(value)).alias("distance"), c["name"].alias("name"))))
    found = carried.select(group, value, best.alias("_best")).where(F.col("_best.distance") <= within)
    return rows.join(found.select(group, value, F.col("_best.name").alias("match")), [group, value], "left").select(*rows.columns, "match")
