"""A training corpus from raw documents: filtered, deduplicated, decontaminated, mixed and sharded.

``STAGES`` names the stages in order.  Each takes the documents that the stage before it kept and the data folder, and
returns the documents that go on; the last adds their shard and slot.  ``run`` stores every stage before the next one
starts, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.curriculum import curriculum, ramped, word_count
from lendlens.llm.decontamination import contained_items
from lendlens.llm.near_duplicates import near_duplicates
from lendlens.llm.sharding import shard
from lendlens.llm.shared import stored, table
from lendlens.llm.toxicity import toxicity, train


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = train(documents, table(spark, folder, "labels"))
    return documents.where(toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts, the one with the smallest id, and only one of its equal rows.  Documents without an id stay."""
    classes = near_duplicates(documents.select(F.col("doc_id").alias("id"), "text"))
    dropped = classes.where("id <> class_id").select(F.col("id").alias("doc_id")).distinct()
    kept = documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
    repeated = documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(again).select(*documents.columns)


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contained_items(documents, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents as often and in the order in which the curriculum reads them; a visit of less than half a document is left out."""
    sources = [r[0] for r in documents.select("source").distinct().collect()]
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    visits = curriculum(sized, ramped(sources)).withColumn("visit", F.explode("visits")).where(F.col("visit.words") * 2 >= F.col("size"))
    return visits.orderBy("visit.time", "doc_id").select("document.*")


def cut_shards(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and their slot in it, for shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    return shard(documents, F.octet_length(text) + 8, F.xxhash64(text), F.col("doc_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    documents = table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name)
    return documents
