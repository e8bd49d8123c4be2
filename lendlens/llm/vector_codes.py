"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Components are integers, so a block of vectors holds few distinct values per dimension.  The block keeps them as
a dictionary and stores each component as a position in it.  A round tabulates the squared difference of every distinct
value to every codebook entry; the distances of all parts are then lookups and sums, whatever the number of vectors.
Blocks are written once and read by every round, and a round returns one sum per dimension and entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens.llm.shared import stored, table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
LARGEST = 1 << 26


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))


def _integers(vectors: pa.ListArray, width: int, scale: float) -> np.ndarray:
    """The scaled components, rounded down, one row per vector; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), dtype=np.int64)
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out[np.arange(width) < lengths[:, None]] = np.clip(scaled, -LARGEST, LARGEST)
    return out


def _blocks(width: int, scale: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn each batch of ``row`` and ``vector`` into one block: its rows, a dictionary of values per dimension, and positions in it."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [np.unique(column, return_inverse=True) for column in _integers(batch.column("vector"), width, scale).T]
            values = pa.array([[v for v, _ in found]], pa.list_(pa.list_(pa.int64())))
            codes = np.array([c for _, c in found], dtype=np.int32)
            rows = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("row"))
            yield pa.RecordBatch.from_arrays([rows, values, pa.array([codes.tobytes()])], ["rows", "values", "codes"])

    return pack


def _nearest(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[pa.Array, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
    """For each block its rows, dictionaries and positions, and per part the nearest entry (the first of equals) and its squared distance.

    ``books`` holds the entries by part, entry and position within the part.
    """
    parts, entries, size = books.shape
    for k in range(batch.num_rows):
        values = [np.array(v, dtype=np.int64) for v in batch.column("values")[k].as_py()]
        codes = np.frombuffer(batch.column("codes")[k].as_buffer(), dtype=np.int32).reshape(parts * size, -1)
        index, least = np.empty((2, parts, codes.shape[1]), dtype=np.int64)
        for part in range(parts):
            distance = np.zeros((codes.shape[1], entries), dtype=np.int64)
            for at in range(size):
                d = part * size + at
                distance += ((values[d][:, None] - books[part, :, at]) ** 2)[codes[d]]
            index[part] = distance.argmin(axis=1)
            least[part] = distance.min(axis=1)
        yield batch.column("rows")[k].values, values, codes, index, least


def _sums(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number and componentwise sum of the parts nearest to each entry, one row per dimension and entry for each task."""
    parts, entries, size = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((2, parts * size, entries), dtype=np.int64)
        for batch in batches:
            for _, values, codes, index, _ in _nearest(batch, books):
                for d in range(parts * size):
                    total[d] += np.bincount(index[d // size], values[d][codes[d]], entries).astype(np.int64)
                    count[d] += np.bincount(index[d // size], minlength=entries)
        d, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (d, entry, total[d, entry], count[d, entry])], ["dimension", "entry", "total", "count"])

    return add


def _coded(books: np.ndarray, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rows of all blocks with ``code`` and ``error``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _, index, least in _nearest(batch, books):
                code = [bytes(c).hex() for c in index.T.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(code), pa.array(least.sum(axis=0))], [*names, "code", "error"])

    return emit


def first_entries(vectors: DataFrame, key: str, vector: str, width: int, parts: int, entries: int, scale: float) -> np.ndarray:
    """The parts of the vectors with the smallest keys, by part, entry and position within the part."""
    keys = [r[0] for r in vectors.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(entries).collect()]
    found = vectors.where(F.col(key).isin(keys)).groupBy(key).agg(F.min(vector).alias("vector")).orderBy(key).select("vector").toArrow()
    starts = _integers(found.column("vector").combine_chunks(), width, scale)
    return starts.reshape(len(starts), parts, width // parts).swapaxes(0, 1)


def compress(vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: float = SCALE) -> tuple[DataFrame, np.ndarray]:
    """The rows with complete vectors, with ``code`` (two hex digits per part) and ``error`` in place of the vector, and the codebooks.

    Components are multiplied by ``scale`` and rounded down.  The codebooks start from the vectors with the smallest keys, the smallest vector where a key repeats.
    Each round replaces every entry by the mean, rounded down, of the parts nearest to it; ``error`` is the squared distance to the final entries.

    Rows with a null vector or a component that is null or not finite are left out.  Rows without a key are coded but start no entry.  Vectors shorter than the longest, or than a
    multiple of ``parts``, count as ending in zeros.  Scaled components beyond ``LARGEST`` count as ``LARGEST``, so that errors fit 64 bits.  Columns named ``code`` or
    ``error`` are replaced.  An empty table gives an empty result and empty codebooks.  ``entries`` is at most 256.
    """
    kept = vectors.where(is_complete(F.col(vector)))
    others = [f for f in vectors.schema if f.name != vector and f.name.lower() not in ("code", "error")]
    longest = kept.agg(F.max(F.size(vector))).first()[0] or 0
    width = -(-longest // parts) * parts
    books = first_entries(kept, key, vector, width, parts, entries, scale)
    result = T.StructType([*others, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if not books.shape[1]:
        books = np.zeros((parts, 1, width // parts), dtype=np.int64)
    row = T.StructType(others)
    layout = T.StructType([T.StructField("rows", T.ArrayType(row)), T.StructField("values", T.ArrayType(T.ArrayType(T.LongType()))), T.StructField("codes", T.BinaryType())])
    blocks = stored(kept.select(F.struct(*(f.name for f in others)).alias("row"), F.col(vector).alias("vector")).mapInArrow(_blocks(width, scale), layout), "vector-blocks")
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sums(books), "dimension long, entry long, total long, count long")
        books = books.copy()
        for d, entry, total, count in sums.groupBy("dimension", "entry").agg(F.sum("total"), F.sum("count")).collect():
            books[d * parts // width, entry, d % (width // parts)] = total // count
    return blocks.mapInArrow(_coded(books, [f.name for f in others]), result), books


def build_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of all embeddings that share its label, and a digest of the codebooks."""
    coded, books = compress(table(spark, folder, "embeddings").select("vec_id", "embedding", "label"), "vec_id", "embedding")
    coded = stored(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
