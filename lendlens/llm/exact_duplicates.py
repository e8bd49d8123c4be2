"""Groups of equal texts, found through an extendible-hash index on shared files.

Texts count as equal when they differ at most in the case of the letters A to Z.  The
index key of a text is the start of its SHA-256 digest.  A directory maps key prefixes to buckets: it doubles,
and overfull buckets split in two, until each bucket's texts fit the capacity.
A bucket is therefore a key range, and one task owns it.  The task reads its texts in
key order, chains texts whose keys collide, and compares their bytes.

Every input task first folds the copies that it holds, so a text with millions of
copies reaches its owner once per input task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.shared import stored, table

BUCKET_BYTES = 16 << 20
_FOLDED_BYTES = 32 << 20
_BATCH_BYTES = 8 << 20


def directory(loads: np.ndarray, capacity: int) -> np.ndarray:
    """The first key prefix of each bucket, for the bytes ``loads`` under every prefix of full depth."""
    firsts, depth = [0], len(loads)
    while True:
        full = [f for f, end in zip(firsts, [*firsts[1:], len(loads)], strict=True) if end - f == depth > 1 and loads[f:end].sum() > capacity]
        if not full:
            return np.array(firsts, dtype=np.int64)
        depth //= 2
        firsts = sorted([*firsts, *(f + depth for f in full)])


def _key(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big") >> 1


def _larger(a: int | None, b: int | None) -> int | None:
    return a if b is None or (a is not None and a > b) else b


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest, key and length of every text."""
    for batch in batches:
        texts = [(t.as_py() or b"").lower() for t in batch.column("text")]
        digests = [hashlib.sha256(t).digest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(digests, pa.binary()), pa.array([_key(d) for d in digests], pa.int64()), pa.array([len(t) for t in texts], pa.int64())],
            ["id", "digest", "key", "size"])


def _rows(entries: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*entries, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _folded(firsts: np.ndarray, shift: int):
    """One row per distinct text of an input task: bucket, key, text, largest id, number of copies."""

    def rows(seen: dict) -> Iterator[pa.RecordBatch]:
        batch, size = [], 0
        for digest, (text, keep, count) in seen.items():
            key = _key(digest)
            batch.append((int(np.searchsorted(firsts, key >> shift, "right")) - 1, key, text, keep, count))
            size += len(text)
            if size > _BATCH_BYTES:
                yield _rows(batch, ["bucket", "key", "text", "keep_id", "copies"], [pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64()])
                batch, size = [], 0
        if batch:
            yield _rows(batch, ["bucket", "key", "text", "keep_id", "copies"], [pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64()])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = {}, 0
        for batch in batches:
            for row, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                text = (text.as_py() or b"").lower()
                digest = hashlib.sha256(text).digest()
                before = seen.get(digest)
                if before and before[0] == text:
                    seen[digest] = (before[0], _larger(before[1], row), before[2] + 1)
                else:
                    seen[digest] = (text, row, 1)
                    held += len(text)
            if held > _FOLDED_BYTES:
                yield from rows(seen)
                seen, held = {}, 0
        yield from rows(seen)

    return fold


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct texts of a key range that arrives in key order, with the largest id and the number of copies."""
    names, types = ["digest", "keep_id", "group_size"], [pa.binary(), pa.int64(), pa.int64()]
    last, chain = None, []
    for batch in batches:
        done = []
        for key, text, keep, copies in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "keep_id", "copies")), strict=True):
            if key != last:
                done += chain
                last, chain = key, []
            for link in chain:
                if link[0] == text:
                    link[1], link[2] = _larger(link[1], keep), link[2] + copies
                    break
            else:
                chain.append([text, keep, copies])
        yield _rows([(hashlib.sha256(t).digest(), k, n) for t, k, n in done], names, types)
    yield _rows([(hashlib.sha256(t).digest(), k, n) for t, k, n in chain], names, types)


def exact_duplicates(documents: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Per row: ``id``, ``keep_id`` (largest id with an equal text), ``group_size``, ``digest`` (SHA-256 of the text with a-z for A-Z).

    ``documents`` needs ``id`` (long) and ``text``; other columns are ignored.  A null text counts as
    empty.  Repeated rows count each.  A null id is never kept while another id has the same text.
    """
    documents = documents.select("id", F.col("text").cast("binary").alias("text"))
    entries = stored(documents.mapInArrow(_described, "id long, digest binary, key long, size long"), "entries")
    distinct = entries.groupBy("key").agg(F.max("size").alias("size"))
    total = distinct.agg(F.sum("size")).first()[0] or 0
    depth = max(4, ceil(log2(max(1, total / bucket_bytes))) + 3)
    loads = np.zeros(1 << depth, dtype=np.int64)
    for prefix, size in distinct.groupBy(F.shiftright("key", 63 - depth).alias("prefix")).agg(F.sum("size")).collect():
        loads[prefix] = size

    index = stored(
        documents.mapInArrow(_folded(directory(loads, bucket_bytes), 63 - depth), "bucket int, key long, text binary, keep_id long, copies long")
        .repartition("bucket").sortWithinPartitions("key")
        .mapInArrow(_compared, "digest binary, keep_id long, group_size long"), "index")
    return entries.join(index.where("group_size > 1"), "digest", "left").select(
        "id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "digest")


def build_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and whether the document is the one that stays."""
    found = exact_duplicates(table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
