"""Join of texts whose sets of five-word runs overlap by at least 0.8 (Jaccard).

The search is a MinHash LSH forest.  Every text gets one signature per tree; the
tree is the prefix trie of those signatures.  Two texts are candidates when they
share a prefix in any tree.  The prefix starts at full depth and is
shortened until a pair exactly at the threshold is found with the target
probability.  Candidates are then compared by their exact sets of word runs.

Copies are represented by one text, and candidates are first gathered into groups, so
neither the copies of a text nor the texts below one trie node are ever paired in a table.
Groups beyond ``BLOCK`` texts are compared block against block, in separate tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.components import connected_components
from lendlens.llm.shared import SIMILARITY, mixed, shingle_hashes, stored, table, word_hashes

TREES = 16
DEPTH = 8
RECALL = 0.99
BLOCK = 512
_COLUMNS = 4096


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix by which a pair at ``similarity`` still meets in one of the trees with probability ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def trie_nodes(shingles: np.ndarray, length: int, trees: int = TREES) -> np.ndarray:
    """The node at depth ``length`` that a set of shingles reaches in each tree."""
    seeds = mixed(np.arange(1, trees * length + 1, dtype=np.uint64)) | np.uint64(1)
    lowest = np.full(len(seeds), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 1024):
        lowest = np.minimum(lowest, np.multiply.outer(seeds, shingles[at : at + 1024]).min(axis=1))
    node = np.arange(1, trees + 1, dtype=np.uint64)
    for level in lowest.reshape(length, trees):
        node = mixed(node * np.uint64(0x9E3779B97F4A7C15) + level)
    return node.view(np.int64)


def signatures(documents: DataFrame, length: int) -> DataFrame:
    """Per document: ``id``, a digest of its word sequence, and its trie nodes (none for a text without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, nodes = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                hashes = word_hashes(text)
                digests.append(hashlib.blake2b(hashes.tobytes() or text.encode("utf-8", "replace"), digest_size=16).digest())
                nodes.append(trie_nodes(shingle_hashes(hashes), length) if len(hashes) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(digests, pa.binary()), pa.array(nodes, pa.list_(pa.int64()))], ["id", "copy", "nodes"])

    return documents.mapInArrow(sign, "id long, copy binary, nodes array<long>")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shared elements of every two sets, from products of 0/1 matrices."""
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[element]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for low in range(0, int(count[count > 1].size), _COLUMNS):
        a, b = np.searchsorted(column, (low, low + _COLUMNS))
        present = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        shared += present @ present.T
    return shared


def _linked(key: tuple, group: pa.Table, similarity: float) -> pa.Table:
    """Links of one pair of blocks: per text their number, and the smallest text reachable by them.

    ``key`` names the two blocks.  Within one block every pair counts, between two only pairs across.
    """
    ids, copies, blocks = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
    sets = [np.unique(shingle_hashes(word_hashes(t.as_py()))) for t in group.column("text")]
    shared, sizes = _overlaps(sets), np.array([len(s) for s in sets])
    alike = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(alike, False)
    if key[1].as_py() != key[2].as_py():
        alike &= blocks[:, None] != blocks[None, :]
    lowest = ids.copy()
    while True:
        reached = np.minimum(lowest, np.where(alike, lowest[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (reached == lowest).all():
            break
        lowest = reached
    return pa.table({"id": ids, "links": (alike @ copies).astype(np.int64), "root": lowest})


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """Similarity classes of texts: ``id``, ``class_id``, ``links``, ``copy_of`` for each row.

    ``documents`` needs ``id`` (long) and ``text``; other columns are ignored.  ``links`` counts the
    other rows with a similar text, copies included; ``class_id`` is the smallest id that links
    reach, and ``copy_of`` the smallest id with the same words.  Texts under five words compare by all
    their words.  Texts without words are alike only when they are equal; a null text
    counts as empty.  Repeated rows count as copies.
    """
    documents = documents.select("id", "text")
    signed = stored(signatures(documents, prefix_length(similarity, recall)), "signatures")
    texts = stored(signed.groupBy("copy", "nodes").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "texts")

    reached = texts.select("id", F.explode("nodes").alias("node"))
    crowded = reached.groupBy("node").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    candidates = reached.join(crowded, "node").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = stored(connected_components(candidates).withColumnRenamed("node", "id"), "groups")

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    members = (
        groups.join(sizes, "component").join(texts.select("id", "copies"), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "component", "copies", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    )
    compared = (
        members.join(documents.dropDuplicates(["id"]) if _repeats(signed) else documents, "id")
        .groupBy("component", "left", "right")
        .applyInArrow(lambda key, group: _linked(key, group, similarity), "id long, links long, root long")
    )
    compared = stored(compared, "compared")
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    similar = links.join(classes.withColumnRenamed("node", "id"), "id", "left")
    per_text = texts.join(similar, "id", "left").select(
        "copy", F.col("id").alias("copy_of"), F.coalesce("component", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return signed.select("id", "copy").join(per_text, "copy").select("id", "class_id", "links", "copy_of")


def _repeats(rows: DataFrame) -> bool:
    """Whether an id occurs more than once."""
    return bool(rows.groupBy("id").count().where("count > 1").limit(1).count())


def build_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of similar documents for every document."""
    documents = table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicates(documents).withColumnRenamed("id", "doc_id")
