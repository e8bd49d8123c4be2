"""How likely texts are under a hashed maximum-entropy model of their words.

A word's probability is that of its class, times that of its group within the class, times its share of the group.  The
frequent words are groups of their own; the others are grouped by their ending.  Both softmaxes see the last word, the word
before it, the one before that, and the last two words together.  Each of these features is hashed to a row of weights, so the model keeps its size
whatever the vocabulary.

Texts are coded once in chunks with a dictionary of their own.  Word counts reach the chunks through buckets of the hashed
vocabulary, so no task and no driver holds all words.  Tasks train copies of the weights on the texts of a round, and their changes are averaged row by row, each weighted
by the gradients behind it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens.llm.shared import mixed, stored, table

CLASSES = 16
FREQUENT = 64
ENDINGS = CLASSES * CLASSES - FREQUENT
ROUNDS = 3
SMOOTHING = 0.1
CHUNK_BYTES = 8 << 20
BUCKET_WORDS = 1_000_000
TASK_TOKENS = 50_000_000
_ROW_BITS = 16
_SLICES = 64
_BATCH = 8192
_RATE = 0.1
_END = np.uint64(1)
_ODD = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0x2545F4914F6CDD1D, 0xD6E8FEB86659FD93))
_INSIDE = np.ones(256, dtype=bool)
_INSIDE[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    base, inverse = np.full(length, _ODD[0]), np.full(length, np.uint64(pow(int(_ODD[0]), -1, 1 << 64)))
    base[0] = inverse[0] = 1
    return np.cumprod(base), np.cumprod(inverse)


def _hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each token, from prefix sums over stretches of the bytes."""
    out, at = np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        until = max(at + 1, int(np.searchsorted(ends, starts[at] + (1 << 18), "right")))
        first, last = starts[at], ends[until - 1]
        powers, inverses = _powers(1 << max(18, int(last - first).bit_length()))
        sums = np.zeros(last - first + 1, dtype=np.uint64)
        np.cumsum((raw[first:last] + np.uint64(1)) * powers[: last - first], out=sums[1:])
        a, b = starts[at:until] - first, ends[at:until] - first
        out[at:until] = mixed((sums[b] - sums[a]) * inverses[a] + (b - a).astype(np.uint64))
        at = until
    return out


def tokens(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending group of every token, and the number of tokens of each text.

    Tokens are runs of characters other than ASCII white space, with A to Z in lower case, and one end per text.  A null text has only its end.
    """
    texts = pa.array(texts).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = _LOWER[np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]] if data and offsets[-1] > offsets[0] else np.empty(0, dtype=np.uint8)
    offsets -= offsets[0]
    inside = np.concatenate((_INSIDE[raw], [False]))
    opens, closes = inside.copy(), np.concatenate((inside[:-1], [False]))
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    joint = offsets[(offsets > 0) & (offsets < len(raw))]
    opens[joint], closes[joint - 1] = inside[joint], inside[joint - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    ending = (raw[ends - 1].astype(np.uint32) << 8) + np.where(ends - starts > 1, raw[np.maximum(ends - 2, 0)], 0)
    before = np.searchsorted(starts, offsets[1:])
    words = np.insert(_hashes(raw, starts, ends), before, _END)
    return words, np.insert((ending * np.uint32(2654435761) >> np.uint32(8)) % ENDINGS, before, 0).astype(np.uint8), np.diff(before, prepend=0) + 1


@dataclass
class Weights:
    """Rows of the two softmaxes, the sums of squared gradients behind each row, and the logarithms of the shares without any context."""

    rows: np.ndarray
    seen: np.ndarray
    prior: np.ndarray

    @classmethod
    def start(cls, mass: np.ndarray) -> Weights:
        """Weights that ignore the context, from the smoothed count of each group."""
        by_class = mass.reshape(CLASSES, CLASSES).T
        prior = np.log(np.vstack((by_class.sum(axis=1) / mass.sum(), by_class / by_class.sum(axis=1, keepdims=True))))
        return cls(np.zeros((2 << _ROW_BITS, CLASSES), dtype=np.float32), np.full(2 << _ROW_BITS, 0.1, dtype=np.float32), prior.astype(np.float32))

    def softmax(self, contexts: list[np.ndarray], groups: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """For classes, then for groups within the true class: the rows used, the log probabilities, and the true outcome."""
        kind, own = groups % CLASSES, groups // CLASSES
        shift = np.uint64(64 - _ROW_BITS)
        inner = kind.astype(np.uint64) * _ODD[2]
        for rows, prior, true in (
            ([(c >> shift).astype(np.int64) for c in contexts], np.repeat(self.prior[:1], len(groups), axis=0), kind),
            ([((c * _ODD[1] + inner) >> shift).astype(np.int64) + (1 << _ROW_BITS) for c in contexts], self.prior.take(kind + 1, axis=0), own),
        ):
            for row in rows:
                prior += self.rows.take(row, axis=0)
            prior -= prior.max(axis=1, keepdims=True)
            prior -= np.log(np.exp(prior).sum(axis=1, keepdims=True))
            yield rows, prior, true

    def learn(self, contexts: list[np.ndarray], groups: np.ndarray) -> None:
        """One gradient step with a rate of its own for each row."""
        for rows, logs, true in self.softmax(contexts, groups):
            slope = np.exp(logs)
            slope[np.arange(len(true)), true] -= 1
            table_ = rows[0][:1] >> _ROW_BITS << _ROW_BITS
            row = np.concatenate(rows).astype(np.uint16)
            order = np.argsort(row, kind="stable")
            row = row.take(order)
            first = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
            step = np.add.reduceat(slope.take(order % len(true), axis=0), first, axis=0)
            row = row.take(first) + table_
            self.seen[row] += np.einsum("ij,ij->i", step, step) / CLASSES
            self.rows[row] -= step * (_RATE / np.sqrt(self.seen.take(row)))[:, None]


@dataclass
class Chunk:
    """The coded texts of one stored row."""

    words: np.ndarray
    endings: np.ndarray
    lengths: np.ndarray
    learns: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, k: int) -> Chunk:
        parts = {c: batch.column(c)[k].as_buffer() for c in ("words", "endings", "lengths", "learns", "tokens")}
        lengths = np.frombuffer(parts["lengths"], dtype=np.int64)
        coded = pa.decompress(parts["tokens"], int(lengths.sum()) * 4, "zstd")
        return cls(np.frombuffer(parts["words"], dtype=np.uint64), np.frombuffer(parts["endings"], dtype=np.uint8), lengths, np.frombuffer(parts["learns"], dtype=bool), np.frombuffer(coded, dtype=np.int32))

    def groups(self, frequent: np.ndarray) -> np.ndarray:
        """The group of each dictionary word; ``frequent`` holds the sorted hashes of the words with a group of their own."""
        place = np.searchsorted(frequent, self.words)
        known = np.append(frequent, 0)[place] == self.words if len(frequent) else np.zeros(len(self.words), dtype=bool)
        return np.where(known, place, FREQUENT + self.endings.astype(np.int64))

    def batches(self, texts: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
        """Positions, contexts and groups of the tokens of the chosen texts."""
        first = np.cumsum(self.lengths) - self.lengths
        chosen = np.flatnonzero(np.repeat(texts, self.lengths))
        before = [np.empty(len(self.tokens), dtype=np.uint64) for _ in range(3)]
        source = self.words.take(self.tokens)
        for word in before:
            word[1:], word[first] = source[:-1], 0
            source = word
        for at in range(0, len(chosen), _BATCH):
            place = chosen[at : at + _BATCH]
            one, two, three = (word.take(place) for word in before)
            keys = (one, two + np.uint64(11), three + np.uint64(77), one * _ODD[1] + two)
            yield place, [k * _ODD[0] for k in keys], groups.take(self.tokens.take(place))


@contextmanager
def _one_chunk_a_batch(spark: SparkSession) -> Iterator[None]:
    """Hand chunks to Python one by one: a task then holds one of them, however many it reads."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows (``row``, ``text``, ``learns``) into chunks of about ``CHUNK_BYTES`` bytes of text, each with a sorted dictionary of word hashes."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes.astype(np.int64)) // CHUNK_BYTES)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            learns = part.column("learns").fill_null(False).to_numpy(zero_copy_only=False)
            found, endings, lengths = tokens(part.column("text"))
            words, first, index = np.unique(found, return_index=True, return_inverse=True)
            counts = np.bincount(index[np.repeat(learns, lengths)], minlength=len(words))
            rows = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), pa.concat_arrays([part.column("row")]))
            coded = pa.compress(index.astype(np.int32).tobytes(), "zstd", asbytes=True)
            values = [words.tobytes(), endings[first].tobytes(), counts.astype(np.int64).tobytes(), lengths.astype(np.int64).tobytes(), learns.tobytes(), coded]
            yield pa.RecordBatch.from_arrays([pa.array([number]), rows, *(pa.array([v], pa.binary()) for v in values)], ["chunk", "rows", "words", "endings", "counts", "lengths", "learns", "tokens"])
            number += 1


def _slices(buckets: int) -> BatchFunction:
    """Cut each chunk's dictionary at equal ranges of the hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.array([(k << 64) // buckets for k in range(1, buckets)], dtype=np.uint64)
        for batch in batches:
            for k in range(batch.num_rows):
                words, counts, endings = (np.frombuffer(batch.column(c)[k].as_buffer(), dtype=t) for c, t in (("words", np.uint64), ("counts", np.int64), ("endings", np.uint8)))
                at = [0, *np.searchsorted(words, bounds).tolist(), len(words)]
                parts = [[x[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)] for x in (words, counts, endings)]
                yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array([batch.column("chunk")[k].as_py()] * buckets), *(pa.array(p, pa.binary()) for p in parts)], ["bucket", "chunk", "words", "counts", "endings"])

    return cut


_TOTALS = "bucket int, chunk long, counts binary, types array<long>, mass array<long>, frequent array<struct<word:long,count:long,ending:int>>"


def _bucket_totals(group: pa.Table) -> pa.Table:
    """Counts over all chunks for each chunk's words of one bucket; the first row also has the bucket's words and tokens by ending, and its most frequent words."""
    parts = [[np.frombuffer(x.as_buffer(), dtype=t) for x in group.column(c)] for c, t in (("words", np.uint64), ("counts", np.int64), ("endings", np.uint8))]
    words, first, index = np.unique(np.concatenate(parts[0]), return_index=True, return_inverse=True)
    total = np.zeros(len(words), dtype=np.int64)
    np.add.at(total, index, np.concatenate(parts[1]))
    endings = np.concatenate(parts[2])[first]
    types = np.bincount(endings[total > 0], minlength=ENDINGS)
    mass = np.bincount(endings, total, ENDINGS).astype(np.int64)
    top = np.lexsort((words, -total))[:FREQUENT]
    frequent = [{"word": w, "count": c, "ending": e} for w, c, e in zip(words[top].view(np.int64).tolist(), total[top].tolist(), endings[top].tolist(), strict=True) if c]
    counts = [x.tobytes() for x in np.split(total[index], np.cumsum([len(p) for p in parts[0]])[:-1])]
    others = [None] * (len(counts) - 1)
    columns = [group.column("bucket"), group.column("chunk"), pa.array(counts, pa.binary()), pa.array([types.tolist(), *others], pa.list_(pa.int64())), pa.array([mass.tolist(), *others], pa.list_(pa.int64())),
               pa.array([frequent, *others], pa.list_(pa.struct([("word", pa.int64()), ("count", pa.int64()), ("ending", pa.int32())])))]
    return pa.Table.from_arrays(columns, ["bucket", "chunk", "counts", "types", "mass", "frequent"])


@dataclass
class Vocabulary:
    """Number of tokens and of distinct tokens learned from, the hashes of the frequent words, and the smoothed count of each group."""

    size: int
    distinct: int
    frequent: np.ndarray
    mass: np.ndarray

    @classmethod
    def of(cls, totals: DataFrame) -> Vocabulary:
        sums = totals.where("types is not null").select(F.posexplode(F.arrays_zip("types", "mass")).alias("ending", "n")).groupBy("ending").agg(F.sum("n.types"), F.sum("n.mass")).collect()
        types, mass = np.zeros((2, ENDINGS), dtype=np.int64)
        for ending, kinds, count in sums:
            types[ending], mass[ending] = kinds, count
        size, distinct = int(mass.sum()), int(types.sum())
        top = totals.select(F.inline("frequent")).orderBy(F.desc("count"), "word").limit(FREQUENT).collect()
        top = sorted((r["word"] % (1 << 64), r["count"], r["ending"]) for r in top)
        single = np.zeros(FREQUENT)
        for place, (_, count, ending) in enumerate(top):
            types[ending] -= 1
            mass[ending] -= count
            single[place] = count + SMOOTHING
        return cls(size, distinct, np.array([w for w, _, _ in top], dtype=np.uint64), np.concatenate((single, mass + SMOOTHING * types)) + SMOOTHING)


def _trained(weights, frequent: np.ndarray, turn: int, teams: int) -> BatchFunction:
    """Changes of the weights after the texts of one round, in slices, each weighted by the gradients behind it.  ``team`` deals the tasks to ``teams`` that are summed first."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old = weights.value
        own = Weights(old.rows.copy(), old.seen.copy(), old.prior)
        for batch in batches:
            for k in range(batch.num_rows):
                chunk = Chunk.read(batch, k)
                for _, contexts, groups in chunk.batches(chunk.learns & (np.arange(len(chunk.lengths)) % ROUNDS == turn), chunk.groups(frequent)):
                    own.learn(contexts, groups)
        seen = own.seen - old.seen
        change = np.concatenate((seen[:, None], seen[:, None] * seen[:, None], seen[:, None] * (own.rows - old.rows)), axis=1)
        parts = [(k, part.astype(np.float32).tobytes()) for k, part in enumerate(np.split(change, 2 * _SLICES)) if part.any()]
        team = [TaskContext.get().partitionId() % teams] * len(parts)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int32()), pa.array(team, pa.int32()), pa.array([p for _, p in parts], pa.binary())], ["slice", "team", "change"])

    return train


def _summed(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), dtype=np.float32).astype(np.float64) for x in group.column("change"))
    return pa.table({"slice": group.column("slice")[:1], "change": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def train(chunks: DataFrame, vocabulary: Vocabulary) -> Weights:
    """Weights after every learning text was read once, in ``ROUNDS`` rounds.

    Each task returns a copy of the weights' changes, so a round uses one task per core of the cluster or, where that is more, per ``TASK_TOKENS`` tokens.
    """
    context = chunks.sparkSession.sparkContext
    weights = Weights.start(vocabulary.mass)
    tasks = max(context.defaultParallelism, vocabulary.size // TASK_TOKENS)
    read = chunks.select("words", "endings", "lengths", "learns", "tokens").coalesce(tasks)
    for turn in range(ROUNDS):
        sent = context.broadcast(weights)
        changes = read.mapInArrow(_trained(sent, vocabulary.frequent, turn, math.isqrt(tasks)), "slice int, team int, change binary")
        by_team = changes.groupBy("slice", "team").applyInArrow(_summed, "slice int, change binary")
        rows, seen = weights.rows.copy(), weights.seen.copy()
        for k, change in by_team.groupBy("slice").applyInArrow(_summed, "slice int, change binary").collect():
            total = np.frombuffer(change, dtype=np.float32).reshape(-1, CLASSES + 2).astype(np.float64)
            at = slice(k * len(total), (k + 1) * len(total))
            by = np.maximum(total[:, :1], 1e-30)
            rows[at] += total[:, 2:] / by
            seen[at] += total[:, 1] / by[:, 0]
        weights = Weights(rows, seen, weights.prior)
        sent.unpersist()
    return weights


def _scored(weights, vocabulary: Vocabulary, names: list[str]) -> BatchFunction:
    """The rows of each chunk with the scores of their texts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = weights.value
        for batch in batches:
            for k in range(batch.num_rows):
                chunk = Chunk.read(batch, k)
                counts = np.concatenate([np.frombuffer(x["counts"].as_buffer(), dtype=np.int64) for x in batch.column("totals")[k]])
                groups = chunk.groups(vocabulary.frequent)
                logs = np.log10(counts + SMOOTHING)
                share = logs - np.log10(vocabulary.mass[groups])
                text = np.repeat(np.arange(len(chunk.lengths)), chunk.lengths)
                base = logs - np.log10(vocabulary.size + SMOOTHING * (vocabulary.distinct + 1))
                known, base, score = (np.bincount(text, values.take(chunk.tokens), len(chunk.lengths)) for values in (counts > 0, base, share))
                for place, contexts, own in chunk.batches(np.ones(len(chunk.lengths), dtype=bool), groups):
                    log = sum(found[np.arange(len(true)), true] for _, found, true in model.softmax(contexts, own))
                    score += np.bincount(text.take(place), log / np.log(10), len(chunk.lengths))
                yield pa.RecordBatch.from_arrays(
                    [*batch.column("rows")[k].values.flatten(), pa.array(chunk.lengths), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)], [*names, "n_tokens", "n_known", "base_score", "score"])

    return score


def language_model_scores(documents: DataFrame, text: str, learns: Column) -> tuple[DataFrame, Vocabulary]:
    """``documents`` (the text and at least one other column) with, in place of the text, the log10 probability of each text, learned from the rows where ``learns`` holds; and the vocabulary.

    Adds ``n_tokens``, ``n_known`` (tokens that the learning texts have), ``base_score`` (by word counts alone, smoothed, without context) and ``score``.
    Within a group, an unknown word counts as a word seen ``SMOOTHING`` times, so the probabilities of all words of a group and of one unknown word add up to the group's.

    A null text counts as empty and has an end only; a null ``learns`` counts as false.  Rows may repeat.  Columns with the names of the results are replaced.  An
    empty table gives an empty result.  Without learning texts, every group is equally likely.
    """
    added = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    others = [f for f in documents.schema if f.name != text and f.name.lower() not in added]
    binary = {c: "binary" for c in ("words", "endings", "counts", "lengths", "learns", "tokens")}
    layout = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("rows", T.ArrayType(T.StructType(others))), *(T.StructField(c, T.BinaryType()) for c in binary)])
    row = F.struct(*(f"`{f.name}`" for f in others))
    chunks = stored(documents.select(row.alias("row"), F.col(text).alias("text"), learns.alias("learns")).mapInArrow(_coded, layout), "coded-texts")
    spark = documents.sparkSession
    words = chunks.agg(F.sum(F.octet_length("words")) / 8).first()[0] or 0
    buckets = max(2 * spark.sparkContext.defaultParallelism, int(words // BUCKET_WORDS))
    result = T.StructType([*others, *(T.StructField(c, T.LongType() if t == "long" else T.DoubleType()) for c, t in added.items())])
    with _one_chunk_a_batch(spark):
        sliced = chunks.select("chunk", "words", "counts", "endings").mapInArrow(_slices(buckets), "bucket int, chunk long, words binary, counts binary, endings binary")
        totals = stored(sliced.groupBy("bucket").applyInArrow(_bucket_totals, _TOTALS), "word-counts")
        vocabulary = Vocabulary.of(totals)
        weights = spark.sparkContext.broadcast(train(chunks, vocabulary))
        by_chunk = totals.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "counts"))).alias("totals"))
        scored = chunks.drop("counts").join(by_chunk, "chunk").mapInArrow(_scored(weights, vocabulary, [f.name for f in others]), result)
        return stored(scored, "text-scores"), vocabulary


def build_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    documents = table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    scores, vocabulary = language_model_scores(documents, "text", ~F.col("held_out"))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(vocabulary.size).cast("long").alias("train_tokens"), "base_score", "score")
