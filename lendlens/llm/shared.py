"""Helpers shared by the corpus operators: table reading, stored intermediates, word hashes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.sources.store import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8

_MULTIPLIER = 0x9E3779B97F4A7C15
_SEPARATORS = re.compile(r"[^\w\x00-\x7f]+")
_WORD_BYTES = np.zeros(256, dtype=bool)
_WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks.  Each call writes a folder of its own.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """Lower-case words of a text: runs of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _grown(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and their inverses, at least ``length`` of each."""
    global _powers, _inverses
    if len(_powers) < length:
        size = max(length, 2 * len(_powers), 1 << 17)
        base = np.full(size, _MULTIPLIER, dtype=np.uint64)
        inverse = np.full(size, pow(_MULTIPLIER, -1, 1 << 64), dtype=np.uint64)
        base[0] = inverse[0] = 1
        _powers, _inverses = np.cumprod(base), np.cumprod(inverse)
    return _powers, _inverses


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each lower-case word, in text order.

    Words are runs of letters and digits.  Separators beyond ASCII become blanks first, so
    single bytes tell where words end.  The hash of a word is the difference of two prefix sums of one
    polynomial over the text's bytes, so the whole text takes a few array passes.
    """
    if not text:
        return np.empty(0, dtype=np.uint64)
    text = text.lower()
    if not text.isascii():
        text = _SEPARATORS.sub(" ", text)
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    inside = np.concatenate(([False], _WORD_BYTES[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _grown(len(raw))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum((raw + np.uint64(1)) * powers[: len(raw)])))
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run of all its words."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_MULTIPLIER) + hashes[k : k + count]
    return mixed(total)
