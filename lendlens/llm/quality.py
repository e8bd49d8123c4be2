"""Text quality by co-training two views of a document.

One classifier sees the text's content, the other only its page metadata.  In each
round either one labels the unlabelled documents that it is surest of, and those labels train the other.  At
the end each view is calibrated on labelled documents that it did not learn from, and both are combined into one score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.shared import stored, table, word_hashes

MOST_LABELLED = 20000
MOST_UNLABELLED = 20000
ROUNDS = 5
_SOURCE_SLOTS = 32
_SHARE_PER_ROUND = 0.05


def content_view(text: str | None) -> list[float]:
    """What the words and characters of a text look like, as shares that do not depend on its length."""
    text = text or ""
    hashes, size = word_hashes(text), max(1, len(text))
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    upper, digits = ((raw >= 65) & (raw <= 90)).sum() / size, ((raw >= 48) & (raw <= 57)).sum() / size
    letters = ((raw >= 97) & (raw <= 122)).sum() / size + upper + (raw >= 192).sum() / size
    marks = {m: text.count(m) / max(1, len(hashes)) for m in (".", ",", "!", "|")}
    spaces = np.isin(raw, (9, 10, 13, 32)).sum() / size
    counts = np.unique(hashes, return_counts=True)[1]
    common = counts.max() / len(hashes) if len(hashes) else 0.0
    echoes = (hashes[1:] == hashes[:-1]).mean() if len(hashes) > 1 else 0.0
    return [upper, digits, letters, spaces, 1 - letters - digits - spaces, *marks.values(), common, echoes, size / max(1, len(hashes)) / 10, float(not len(hashes))]


def metadata_view(source: str | None, lang: str | None, n_chars: float | None) -> list[float]:
    """Source, language and recorded length; a missing value has a place of its own."""
    slots = np.zeros(2 * _SOURCE_SLOTS)
    slots[sum((source or "").encode()) % _SOURCE_SLOTS] = 1
    slots[_SOURCE_SLOTS + sum((lang or "").encode()) % _SOURCE_SLOTS] = 1
    missing = n_chars is None or n_chars != n_chars
    length = 0.0 if missing else np.log1p(max(0.0, float(n_chars))) / 10
    return [*slots, length, length**2, float(missing)]


@dataclass
class Logistic:
    """A logistic model on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def margin(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale @ self.weights[1:] + self.weights[0], -30, 30)

    @staticmethod
    def fitted(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 25) -> Logistic:
        """Newton steps with an L2 penalty, so that separable or one-sided labels still give finite weights."""
        mean, scale = features.mean(axis=0), features.std(axis=0)
        scale[scale < 1e-9] = 1
        x = np.column_stack([np.ones(len(features)), (features - mean) / scale])
        weights, penalty = np.zeros(x.shape[1]), np.diag([1e-3, *[ridge] * features.shape[1]])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ weights)
            weights += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        return Logistic(mean, scale, weights)


@dataclass
class QualityModel:
    """Both views and the model that calibrates and combines them."""

    views: tuple[Logistic, Logistic]
    combined: Logistic

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        margins = np.column_stack([view.margin(x) for view, x in zip(self.views, (content, metadata), strict=True)])
        return 1 / (1 + np.exp(-self.combined.margin(margins)))


def co_train(labelled: tuple[np.ndarray, np.ndarray], labels: np.ndarray, unlabelled: tuple[np.ndarray, np.ndarray], rounds: int = ROUNDS) -> QualityModel:
    """Fit both views.  Every fifth labelled document is kept for calibration."""
    kept = np.arange(len(labels)) % 5 == 4 if len(labels) >= 10 else np.ones(len(labels), dtype=bool)
    taught = ~kept if len(labels) >= 10 else kept
    training = [(view[taught], labels[taught]) for view in labelled]
    free = [np.ones(len(view), dtype=bool) for view in unlabelled]
    quota = int(np.ceil(_SHARE_PER_ROUND * len(unlabelled[0])))
    good = labels.mean()
    for _ in range(rounds):
        views = [Logistic.fitted(*data) for data in training]
        for teacher, pupil in ((0, 1), (1, 0)):
            margin = views[teacher].margin(unlabelled[teacher])
            order = np.argsort(margin, kind="stable")
            order = order[free[pupil][order]]
            worst, best = order[: round(quota * (1 - good))], order[::-1][: round(quota * good)]
            worst, best = worst[margin[worst] < -1], best[margin[best] > 1]
            new = np.concatenate([worst, best])
            free[pupil][new] = False
            features, known = training[pupil]
            training[pupil] = (np.concatenate([features, unlabelled[pupil][new]]), np.concatenate([known, np.repeat([0.0, 1.0], [len(worst), len(best)])]))
    views = tuple(Logistic.fitted(*data) for data in training)
    margins = np.column_stack([view.margin(x[kept]) for view, x in zip(views, labelled, strict=True)])
    return QualityModel(views, Logistic.fitted(margins, labels[kept]))


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "content": [content_view(t) for t in batch["text"]],
            "metadata": [metadata_view(*row) for row in zip(batch["source"], batch["lang"], batch["n_chars"], strict=True)]})


def quality_scores(documents: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED, most_unlabelled: int = MOST_UNLABELLED) -> DataFrame:
    """Per document row: ``doc_id`` and ``score``, the probability that the text is of good quality.

    ``documents`` needs ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars``, ``labels`` needs ``doc_id`` and ``quality`` (0 or 1); other
    columns are ignored and any value may be null.  The fit uses at most ``most_labelled`` labelled and ``most_unlabelled`` other documents,
    picked by a hash of the id.  Without labels every score is 0.5.
    """
    views = stored(documents.select("doc_id", "text", "source", "lang", F.col("n_chars").cast("double").alias("n_chars")).mapInPandas(
        _features, "doc_id long, content array<double>, metadata array<double>"), "views")
    order = F.xxhash64("doc_id", F.lit("sample"))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    ids = views.select("doc_id").where("doc_id is not null").distinct().join(known, "doc_id", "left")
    sample = ids.where("quality is not null").orderBy(order, "doc_id").limit(most_labelled).union(
        ids.where("quality is null").orderBy(order, "doc_id").limit(most_unlabelled))
    drawn = views.join(F.broadcast(sample), "doc_id").toPandas().sort_values("doc_id", kind="stable")
    arrays = lambda rows: tuple(np.array(rows[c].tolist(), dtype=float).reshape(len(rows), -1) for c in ("content", "metadata"))
    taught, others = drawn[drawn["quality"].notna()], drawn[drawn["quality"].isna()]
    if taught.empty:
        return views.select("doc_id", F.lit(0.5).alias("score"))
    model = co_train(arrays(taught), taught["quality"].to_numpy(), arrays(others) if len(others) else tuple(x[:0] for x in arrays(taught)))

    @F.pandas_udf("double")
    def score(content: pd.Series, metadata: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(content.tolist(), dtype=float), np.array(metadata.tolist(), dtype=float)))

    return views.select("doc_id", score("content", "metadata").alias("score"))


def build_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
