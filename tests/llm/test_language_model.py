"""The word model: counts and base scores against plain Python, and scores against the base on texts it never saw."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendlens.llm.language_model import CLASSES, SMOOTHING, build_language_model_scores, language_model_scores, tokens
from lendlens.llm.shared import table

LOWER = {k: k + 32 for k in range(65, 91)}


def words_by_hand(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), ""]


def test_tokens_of_odd_texts():
    texts = [None, "", " ", "a", "ab", "A b\x0bB", "É é", "x" * 700_000 + " y", "no\x1fbreak here", "a b " * 200_000, "the", "b"]
    for part in (pa.array(texts), pa.array(["cut off", *texts]).slice(1)):
        words, endings, lengths = tokens(part)
        expected = [words_by_hand(t) for t in texts]
        assert lengths.tolist() == [len(w) for w in expected]
        assert len(words) == len(endings) == sum(lengths)
        hashes = {}
        for word, found in zip((w for ws in expected for w in ws), words.tolist(), strict=True):
            assert hashes.setdefault(word, found) == found
        assert len(set(hashes.values())) == len(hashes)


def test_scores_of_the_sample(spark, sf001):
    documents = table(spark, sf001, "documents").toPandas().set_index("doc_id")["text"].map(words_by_hand)
    found = build_language_model_scores(spark, sf001).toPandas().set_index("doc_id").loc[documents.index]
    held_out = np.array([zlib.crc32(str(k).encode()) % 10 == 0 for k in documents.index])
    counts = Counter(w for words in documents[~held_out] for w in words)
    size = sum(counts.values())
    share = lambda w: math.log10((counts[w] + 0.1) / (size + 0.1 * (len(counts) + 1)))
    assert (found["held_out"] == held_out).all()
    assert (found["train_tokens"] == size).all()
    assert (found["n_tokens"] == documents.map(len)).all()
    assert (found["n_known"] == documents.map(lambda words: sum(w in counts for w in words))).all()
    assert found["base_score"].to_numpy() == pytest.approx(documents.map(lambda words: sum(map(share, words))).to_numpy())
    unseen = found[held_out]
    assert unseen["score"].sum() > unseen["base_score"].sum() + 0.25 * unseen["n_tokens"].sum()


def test_word_order_is_learned_and_odd_rows_get_scores(spark):
    rng = random.Random(3)
    follows = {"one": "two", "two": "three", "three": "four", "four": "one"}
    rows = []
    for k in range(1500):
        word, text = rng.choice(sorted(follows)), []
        for _ in range(40):
            text.append(word)
            word = follows[word]
        rows.append((k, " ".join(text), True, 0.0))
    rows += [(-1, " ".join(["one two three four"] * 10), False, 0.0), (-2, " ".join(["four three two one"] * 10), None, 0.0), (None, None, False, None), (-3, "", False, 0.0), (-3, "", False, 0.0), (-4, "never seen", False, 0.0)]
    texts = spark.createDataFrame(rows, "id long, text string, learns boolean, score double")
    scores, vocabulary = language_model_scores(texts, "text", F.col("learns"))
    assert scores.columns == ["id", "learns", "n_tokens", "n_known", "base_score", "score"]
    found = scores.where("id is null or id < 0").toPandas().fillna({"id": 0}).drop_duplicates().set_index("id")
    assert len(found) == 5 and scores.count() == len(rows)
    assert found.loc[-1, "score"] > 0.4 * found.loc[-1, "base_score"] > found.loc[-2, "score"]
    assert found.loc[0, "n_tokens"] == 1 and found.loc[0, "score"] == found.loc[-3, "score"]
    assert found.loc[-4, "n_known"] == 1 and np.isfinite(found["score"]).all()
    assert (vocabulary.size, vocabulary.distinct) == (1500 * 41, 5)
    assert vocabulary.mass.sum() == pytest.approx(vocabulary.size + SMOOTHING * (vocabulary.distinct + CLASSES**2))


def test_no_texts_to_learn_from(spark):
    texts = spark.createDataFrame([(1, "a b")], "id long, text string")
    assert language_model_scores(texts.limit(0), "text", F.lit(True))[0].count() == 0
    row = language_model_scores(texts, "text", F.lit(False))[0].first()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)
    assert row["score"] == pytest.approx(3 * math.log10(1 / CLASSES**2), rel=1e-5)
