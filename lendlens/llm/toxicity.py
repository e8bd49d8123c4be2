"""Toxicity classifier learned from confirmed toxic texts and unlabelled text.

Labels confirm some toxic texts; all other text is a mixture.  The classifier is
a logistic model over words and word beginnings, fitted with the non-negative positive-unlabelled
risk: the loss on unlabelled text minus the part that toxic text is expected to cause there, which must not
fall below zero.  The class prior gives that expected part.

Only the few terms that explain the toxic texts enter the model, so the length of a clean
text does not move its score.  The model is a small table of weights and scores whole texts inside tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.shared import table

MOST_TOXIC = 2000
MOST_UNLABELLED = 6000
BEGINNINGS = (4, 5, 6)
_EVIDENCE = 20.0
_BIAS = -2.0
_LEAST_TEXTS = 3
_WORD = re.compile(r"[^\W_]+")


def terms(words: Collection[str]) -> set[str]:
    """The words, marked by a final space, and their beginnings of four to six letters."""
    return {f"{w} " for w in words} | {w[:n] for w in words for n in BEGINNINGS if len(w) >= n}


@dataclass
class ToxicityModel:
    """Term weights of a logistic model."""

    weights: dict[str, float]
    bias: float

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of toxicity of each text; a text without known terms gets the lowest score."""
        starts = {t.rstrip()[: BEGINNINGS[0]] for t in self.weights}
        sums = []
        for text in texts:
            found = terms({w for w in _WORD.findall((text or "").lower()) if w[: BEGINNINGS[0]] in starts})
            sums.append(self.bias + sum(self.weights[t] for t in sorted(found & self.weights.keys())))
        return 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -50, 50)))


@dataclass
class _WordLists:
    """Word lists that stay in Arrow memory and are decoded one at a time."""

    column: pa.ChunkedArray

    def __iter__(self) -> Iterator[list[str]]:
        return (words.as_py() for words in self.column)


def common_terms(toxic: Iterable[Collection[str]]) -> list[str]:
    """Terms that several toxic texts hold."""
    seen = Counter(t for words in toxic for t in terms(words))
    return sorted(t for t, count in seen.items() if count >= _LEAST_TEXTS)


def corpus_counts(documents: DataFrame, names: list[str]) -> tuple[np.ndarray, int]:
    """In how many of all documents each term occurs, and the number of documents.

    Each task counts its own documents, so the driver receives at most one row per term.
    """
    place = {t: k for k, t in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(place) + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for t in terms(set(_WORD.findall((text.as_py() or "").lower()))) & place.keys():
                    counts[place[t]] += 1
            counts[-1] += batch.num_rows
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["term", "texts"])

    found = documents.select("text").mapInArrow(count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts")).toPandas()
    counts = np.zeros(len(names) + 1, dtype=np.int64)
    counts[found["term"].to_numpy(dtype=np.int64)] = found["texts"]
    return counts[:-1], int(counts[-1])


def occurrences(names: list[str], toxic: Iterable[Collection[str]], unlabelled: Iterable[Collection[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and term of every occurrence, and which texts are known to be toxic."""
    place, known = {t: k for k, t in enumerate(names)}, []
    rows = []
    for group, is_toxic in ((toxic, True), (unlabelled, False)):
        for words in group:
            rows.append(np.array([place[t] for t in terms(words) & place.keys()], dtype=np.int32))
            known.append(is_toxic)
    return np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([np.empty(0, dtype=np.int32), *rows]), np.array(known, dtype=bool)


def telling_terms(row: np.ndarray, column: np.ndarray, known: np.ndarray, size: int, corpus: tuple[np.ndarray, int], evidence: float = _EVIDENCE) -> tuple[list[int], float]:
    """Terms that explain why texts are toxic, and the toxic share of the unlabelled texts.

    Terms of toxic text only are as much rarer elsewhere as toxic texts are; that ratio, taken over the most telling terms, is the share.  Terms are
    picked by a likelihood-ratio test, and texts that hold a picked term are set aside before the next pick, so words that merely
    stand beside a telling one are left out.  No term may be much more frequent in unlabelled text than toxic text explains.
    Both the share and that limit rest on ``corpus``, the counts over all documents.
    """
    open_ = np.ones(len(known), dtype=bool)
    picked, prior, allowed = [], 0.0, None
    while size and (open_ & known).any() and (open_ & ~known).any():
        n, m = (open_ & known).sum(), (open_ & ~known).sum()
        a, b = (np.bincount(column[(open_ & group)[row]], minlength=size).astype(float) for group in (known, ~known))
        if allowed is None:
            held, texts = corpus
            best = np.argsort(-_likelihood_ratio(a, n, held, texts), kind="stable")[:50]
            prior = float(np.quantile(held[best] / texts / np.maximum(a[best] / n, 1e-9), 0.25))
            allowed = held / texts <= 1.5 * prior * a / n + 2 / texts
        gain = _likelihood_ratio(a, n, b, m)
        term = int(np.argmax(np.where(allowed, gain, 0)))
        if not allowed[term] or gain[term] < evidence:
            break
        picked.append(term)
        open_[row[column == term]] = False
    return picked, min(max(prior, 1e-3), 0.5)


def _likelihood_ratio(a: np.ndarray, n: int, b: np.ndarray, m: int) -> np.ndarray:
    """Likelihood ratio for terms that are more frequent in ``n`` toxic texts (``a``) than in ``m`` others (``b``)."""
    rate = (a + b) / (n + m)
    return np.where(a / n > b / m, 2 * (_gain(a, n, rate) + _gain(b, m, rate)), 0)


def _gain(count: np.ndarray, size: int, rate: np.ndarray) -> np.ndarray:
    """Log-likelihood gained by giving a group of ``size`` texts a rate of its own."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(count > 0, count * np.log(count / (size * rate)), 0) + np.where(count < size, (size - count) * np.log((size - count) / (size * (1 - rate))), 0)


def fit(names: list[str], corpus: tuple[np.ndarray, int], toxic: Iterable[Collection[str]], unlabelled: Iterable[Collection[str]], steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled risk of the sigmoid loss by gradient steps (Adam) over all data.

    Each text is given by its distinct words, ``corpus`` has the counts of the terms ``names`` over all documents.  The score of a text without known terms stays fixed.
    ``decay`` is relative to the class prior, as the loss on toxic text is.
    """
    row, column, known = occurrences(names, toxic, unlabelled)
    picked, prior = telling_terms(row, column, known, len(names), corpus)
    if not picked:
        return ToxicityModel({}, _BIAS)
    place = np.zeros(len(names), dtype=np.int64)
    place[picked] = np.arange(1, len(picked) + 1)
    used = place[column] > 0
    row, column = np.concatenate([np.arange(len(known)), row[used]]), np.concatenate([np.zeros(len(known), dtype=np.int64), place[column[used]]])
    names, n, m = [names[k] for k in picked], known.sum(), (~known).sum()
    weights, mean, square = np.zeros(len(names) + 1), 0.0, 0.0
    weights[0] = _BIAS
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[column], len(known)), -50, 50)))
        clean_risk = p[~known].mean() - prior * p[known].mean()
        clean_slope = np.where(known, -prior / n, 1 / m)
        slope = p * (1 - p) * ((clean_slope if clean_risk > 0 else 0) - np.where(known, prior / n, 0))
        gradient = np.bincount(column, slope[row], len(weights)) + decay * prior * weights
        gradient[0] = 0
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(dict(zip(names, weights[1:].tolist(), strict=True)), float(weights[0]))


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(set(_WORD.findall((t.as_py() or "").lower()))) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], ["toxic", "words"])


def train(documents: DataFrame, labels: DataFrame, most_toxic: int = MOST_TOXIC, most_unlabelled: int = MOST_UNLABELLED) -> ToxicityModel:
    """Fit a model to ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    The weights are fitted to at most ``most_toxic`` confirmed toxic texts and ``most_unlabelled`` texts drawn from all documents, picked by a hash of the id.
    The class prior and the terms that may enter the model come from counts over all documents.  Without
    toxic texts, or without terms that set them apart, every text gets the same low score.
    """
    order = F.xxhash64("doc_id", F.lit("sample"))
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    toxic = known.where("toxic = 1").select("doc_id").join(documents.select("doc_id"), "doc_id").distinct().orderBy(order, "doc_id").limit(most_toxic)
    others = documents.select("doc_id").where("doc_id is not null").orderBy(order, "doc_id").limit(most_unlabelled)
    sample = toxic.withColumn("toxic", F.lit(True)).union(others.withColumn("toxic", F.lit(False)))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    found = texts.mapInArrow(_word_sets, "toxic boolean, words array<string>").toArrow().sort_by("toxic")
    is_toxic = found.column("toxic")
    confirmed, others = (_WordLists(found.filter(mask).column("words")) for mask in (is_toxic, pc.invert(is_toxic)))
    names = common_terms(confirmed)
    return fit(names, corpus_counts(documents, names), confirmed, others) if names else ToxicityModel({}, _BIAS)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column between 0 and 1.  A null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document's labels are kept from training, for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def build_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model that saw no label of the held-out fifth."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train(documents.where(~held_out(F.col("doc_id"))), labels.where(~held_out(F.col("doc_id"))))
    scores = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
