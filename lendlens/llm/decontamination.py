"""Benchmark items that occur inside documents.

A short item covers only a sliver of a long document, so their Jaccard similarity says
nothing.  The search estimates containment instead: the MinHash sketch of an
item is the few smallest hashes of its five-word runs, and a document that contains the
item must hold most of them.  Items are partitioned by size; each size class has its own
sketch length and number of hits to ask for, and meets only documents that are long enough.
Every candidate is then checked by the exact share of the item's word runs that the document holds.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.shared import SHINGLE_WORDS, SIMILARITY, bound, stored, table, words

SKETCH = 16
MISSED = 0.001


def hits_needed(sketch: int, containment: float = SIMILARITY, missed: float = MISSED) -> int:
    """The most hits to ask for so that an item contained exactly at the threshold is missed with at most this probability."""
    below, hits = 0.0, 0
    while hits < sketch:
        below += comb(sketch, hits) * containment**hits * (1 - containment) ** (sketch - hits)
        if below > missed:
            break
        hits += 1
    return max(1, hits)


def _runs(text: Column, run) -> Column:
    """``run`` applied to every five successive words of a text; none for a shorter text."""

    def runs(parts: Column) -> Column:
        starts = F.when(F.size(parts) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(parts) - (SHINGLE_WORDS - 1))).otherwise(F.array().cast("array<int>"))
        return F.array_distinct(F.transform(starts, lambda at: run(F.slice(parts, at, SHINGLE_WORDS))))

    return bound(words(text), runs)


def item_sketches(items: DataFrame, containment: float, sketch: int) -> DataFrame:
    """One row per item and sketched hash, with what its size class asks of a document."""
    hashes = F.array_sort(_runs(F.col("text"), F.xxhash64))
    counted = items.select("item_id", hashes.alias("hashes")).withColumn("size", F.size("hashes")).where("size > 0")
    classes = F.create_map(*[F.lit(x) for k in range(1, sketch + 1) for x in (k, hits_needed(k, containment))])
    return counted.select(
        "item_id", F.explode(F.slice("hashes", 1, sketch)).alias("hash"),
        F.ceil(F.pow(F.lit(2), F.floor(F.log2("size"))) * containment).alias("least_size"),
        classes[F.least("size", F.lit(sketch))].alias("hits_needed"))


def contained_items(documents: DataFrame, items: DataFrame, containment: float = SIMILARITY, sketch: int = SKETCH) -> DataFrame:
    """Items contained in documents: ``doc_id``, ``item_id``, ``containment`` (share of the item's word runs).

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    ignored.  Texts under five words and null texts have no word runs: such items are found
    nowhere, such documents hold nothing.  Rows without an id are not reported.  Repeated rows give one result.
    """
    documents, items = documents.select("doc_id", "text"), items.select("item_id", "text").distinct()
    held = documents.select("doc_id", _runs(F.col("text"), F.xxhash64).alias("hashes"))
    candidates = (
        held.select("doc_id", F.size("hashes").alias("size"), F.explode("hashes").alias("hash"))
        .join(item_sketches(items, containment, sketch), "hash").where("size >= least_size")
        .groupBy("doc_id", "item_id").agg(F.count("*").alias("hits"), F.max("hits_needed").alias("hits_needed"))
        .where("hits >= hits_needed").select("doc_id", "item_id")
    )
    wanted = items.select("item_id", _runs(F.col("text"), lambda run: F.concat_ws(" ", run)).alias("wanted"))
    found = (
        documents.join(stored(candidates, "candidates"), "doc_id")
        .select("doc_id", "item_id", _runs(F.col("text"), lambda run: F.concat_ws(" ", run)).alias("present"))
        .join(wanted, "item_id")
        .select("doc_id", "item_id", (F.size(F.array_intersect("wanted", "present")) / F.size("wanted")).alias("containment"))
    )
    return found.where(F.col("containment") >= containment).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def build_contained_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
