"""Shards of nearly equal size, cut at sampled splitters.

A sample in which every record's chance grows with its size gives the quantiles of the
sort key, and records are partitioned at them.  Ranges that turn out overfull are
subdivided by a sample of their own.  With the exact size of each range known,
every range finds the shards of its own records without seeing the others.

Records of one group get neighbouring keys.  Large groups are dealt to shards first, largest first, and the ranges then fill
what is left of each shard.  A group is split only if it does not fit into one shard.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lendlens.llm.shared import stored, table

SHARDS = 24
RANGE_BYTES = 1 << 30
LARGE_SHARE = 0.05
_SAMPLES_A_RANGE = 32
_MEMBER_BITS = 24


def sort_key(group: Column, member: Column) -> Column:
    """A key that keeps a group's records together and orders them by a hash of ``member``."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(group), _MEMBER_BITS + 1), _MEMBER_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(member), 64 - _MEMBER_BITS))


def quantiles(keys: np.ndarray, weights: np.ndarray, parts: int) -> np.ndarray:
    """Keys that cut a weighted sample into ``parts`` of equal weight; a cut falls inside a group only if the group spans several cuts."""
    order = np.argsort(keys, kind="stable")
    keys, until = keys[order], np.cumsum(weights[order])
    if not len(keys):
        return keys
    cuts = keys[np.minimum(np.searchsorted(until, until[-1] * np.arange(1, parts) / parts), len(keys) - 1)]
    groups, count = np.unique(cuts >> _MEMBER_BITS, return_counts=True)
    hot = np.isin(cuts >> _MEMBER_BITS, groups[count > 1])
    return np.unique(np.where(hot, cuts, cuts >> _MEMBER_BITS << _MEMBER_BITS))


def _range_of(splitters: np.ndarray, column: str = "_key") -> Column:
    """The range of ``column`` between the splitters."""

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), "right").astype(np.int32))

    return find(column)


def deal(groups: Mapping[int, int], total: int, shards: int) -> tuple[dict[int, int], np.ndarray]:
    """The shard of each large group (given with its size), and how much all other records fill up to and including each shard.

    The largest group goes first, always to the emptiest shard.  The rest levels the shards as far as it can.
    """
    loads, places = np.zeros(shards), {}
    for group, size in sorted(groups.items(), key=lambda g: (-g[1], g[0])):
        places[group] = int(np.argmin(loads))
        loads[places[group]] += size
    rest, ascending = total - loads.sum(), np.sort(loads)
    levels = (rest + np.cumsum(ascending)) / np.arange(1, shards + 1)
    level = levels[np.flatnonzero(levels >= ascending)[-1]]
    return places, np.cumsum(np.maximum(level - loads, 0))


def splitters(records: DataFrame, total: int, parts: int) -> tuple[np.ndarray, dict[int, int]]:
    """Boundaries of about ``parts`` ranges of ``_key`` with similar sums of ``_size``, and the exact sum of each range."""
    cuts = np.empty(0, dtype=np.int64)
    crowded, loads = {0: total}, {}
    for _ in range(8):
        chance = F.col("_size") * (_SAMPLES_A_RANGE * parts / max(1, total))
        luck = F.shiftrightunsigned(F.xxhash64("_key", "_size", F.lit(len(cuts))), 11) / float(1 << 53)
        sample = records.withColumn("_range", _range_of(cuts)).where(F.col("_range").isin(list(crowded)) & (luck < chance)).select("_range", "_key", F.greatest(F.lit(1.0), chance).alias("weight")).toPandas()
        new = [quantiles(own["_key"].to_numpy(), own["weight"].to_numpy(), 1 + int(np.ceil(crowded[at] * parts / max(1, total)))) for at, own in sample.groupby("_range")]
        more = np.unique(np.concatenate([cuts, *new])).astype(np.int64)
        if len(more) == len(cuts) and loads:
            break
        cuts = more
        found = records.groupBy(_range_of(cuts).alias("_range")).agg(F.sum("_size"), F.min("_key") < F.max("_key")).collect()
        loads = {r[0]: r[1] for r in found}
        crowded = {r[0]: r[1] for r in found if r[2] and r[1] > 2 * total / parts}
        if not crowded:
            break
    return cuts, loads


def shard(documents: DataFrame, size: Column, group: Column, member: Column, shards: int = SHARDS, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The input rows with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    ``size`` is the weight of a row (positive), ``group`` what should stay together, ``member`` what tells the rows of a group apart.  All
    columns stay, except that columns named ``shard`` or ``slot`` are replaced.  Shard sizes differ by about the largest row and
    ``LARGE_SHARE`` of a shard, unless whole groups leave no such division.  Rows that are equal throughout may swap places.  An empty table gives an empty result.
    """
    kept = [c for c in documents.columns if c.lower() not in ("shard", "slot")]
    keyed = documents.withColumns({"_size": size.cast("long"), "_key": sort_key(group, member)}).select(*kept, "_size", "_key")
    records = stored(keyed.select("_size", "_key"), "keys")
    total = records.agg(F.sum("_size")).first()[0] or 0
    cuts, loads = splitters(records, total, max(8 * shards, -(-total // range_bytes)))

    # At most ``shards / LARGE_SHARE`` groups can be this large.
    of_group = F.shiftright("_key", _MEMBER_BITS).alias("_group")
    large = records.groupBy(of_group, _range_of(cuts).alias("_range")).agg(F.sum("_size").alias("_part")).groupBy("_group").agg(
        F.sum("_part").alias("_bytes"), F.collect_list(F.struct("_range", "_part")).alias("parts"),
    ).where((F.col("_bytes") > total / shards * LARGE_SHARE) & (F.col("_bytes") <= total / shards)).collect()
    for found in large:
        for part in found["parts"]:
            loads[part["_range"]] -= part["_part"]
    places, filled = deal({r["_group"]: r["_bytes"] for r in large}, total, shards)
    starts, before = [], 0
    for at in sorted(loads):
        starts.append((at, before))
        before += loads[at]
    spark = documents.sparkSession
    starts = spark.createDataFrame(starts, "_range int, _before long")
    own = F.broadcast(spark.createDataFrame(list(places.items()), "_group long, _own int"))

    def placed(rows: DataFrame) -> DataFrame:
        inside = W.partitionBy("_range").orderBy("_key", "_size")
        group_ = W.partitionBy("_range", "_group")
        return (
            rows.withColumns({"_range": _range_of(cuts), "_group": of_group}).join(own, "_group", "left")
            .withColumn("_fills", F.when(F.col("_own").isNull(), F.col("_size")).otherwise(0))
            .withColumn("_until", F.sum("_fills").over(inside.rowsBetween(W.unboundedPreceding, 0)))
            .withColumns({"_end": F.max("_until").over(group_), "_bytes": F.sum("_fills").over(group_)})
            .join(starts, "_range")
            .withColumn("_middle", F.col("_before") + F.when(F.col("_bytes") <= total / shards * LARGE_SHARE, F.col("_end") - F.col("_bytes") / 2).otherwise(F.col("_until") - F.col("_size") / 2))
            .withColumn("shard", F.coalesce("_own", F.least(_range_of(filled, "_middle"), F.lit(shards - 1))))
        )

    counts = placed(records).groupBy("shard", "_range").agg(F.count("*").alias("_rows"))
    counts = counts.select("shard", "_range", F.coalesce(F.sum("_rows").over(W.partitionBy("shard").orderBy("_range").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("_first"))
    number = F.row_number().over(W.partitionBy("_range", "shard").orderBy("_key", "_size"))
    return placed(keyed).withColumn("_number", number).join(counts, ["shard", "_range"]).select(*kept, "shard", (F.col("_first") + F.col("_number") - 1).alias("slot"))


def build_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for shards of nearly equal bytes that keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    sized = stored(table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "sizes")
    return shard(sized, F.col("size"), F.col("text_hash"), F.col("doc_id")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
