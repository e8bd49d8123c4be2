"""Vector codes against plain integer arithmetic."""

import hashlib
import math

import numpy as np
import pytest

from lendlens.llm.shared import table
from lendlens.llm.vector_codes import build_vector_codes, compress


def codes_by_hand(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int) -> tuple[dict[int, tuple[str, int]], list]:
    """Codes, errors and codebooks by comparing every part with every entry."""
    ints = {k: [math.floor(4096 * x) for x in v] for k, v in sorted(vectors.items())}
    size = len(next(iter(ints.values()))) // parts
    books = [[v[p * size : (p + 1) * size] for v in list(ints.values())[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for last in [False] * rounds + [True]:
        nearest = {(k, p): min((away(v[p * size : (p + 1) * size], e), i) for i, e in enumerate(books[p])) for k, v in ints.items() for p in range(parts)}
        if last:
            break
        for p in range(parts):
            for i in range(len(books[p])):
                if own := [ints[k][p * size : (p + 1) * size] for k in ints if nearest[k, p][1] == i]:
                    books[p][i] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return {k: ("".join(f"{nearest[k, p][1]:02x}" for p in range(parts)), sum(nearest[k, p][0] for p in range(parts))) for k in ints}, books


def test_codes_of_the_sample_equal_plain_arithmetic(spark, sf001):
    embeddings = table(spark, sf001, "embeddings").toPandas()
    expected, books = codes_by_hand(dict(zip(embeddings["vec_id"], embeddings["embedding"].map(lambda v: [float(x) for x in v]), strict=True)), 8, 16, 6)
    found = build_vector_codes(spark, sf001).toPandas().merge(embeddings[["vec_id", "label"]])
    assert {r.vec_id: (r.code, r.error) for r in found.itertuples()} == expected
    assert (found["label_error"] == found.groupby("label", dropna=False)["error"].transform("sum")).all()
    assert set(found["codebooks_sha256"]) == {hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()}


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (3, [0.5, -0.5, 0.25, 1.0], None, "a"), (3, [0.5, -0.5, 0.25, 1.0], None, "a"), (1, [0.1, 0.1, 0.1, 0.1], 1, "b"), (2, None, 1, "c"), (4, [0.1, None, 0.1, 0.1], 1, "d"),
        (5, [nan, 0.0, 0.0, 0.0], 1, "e"), (6, [0.0, -inf, 0.0, 0.0], 1, "f"), (None, [0.1, 0.1, 0.1, 0.1], 1, "g"), (7, [0.1], 1, "h"), (8, [1e30, 0.0, 0.0, 0.0], 1, "i"), (9, [], 1, "j")]
    vectors = spark.createDataFrame(rows, "id long, vector array<float>, code int, row string")
    found, books = compress(vectors, "id", "vector", parts=2, entries=3, rounds=2)
    assert found.columns == ["id", "row", "code", "error"]
    by_row = {r["row"]: r for r in found.collect()}
    assert set(by_row) == set("abghij") and found.count() == 7
    assert by_row["g"]["code"] == by_row["b"]["code"]
    assert books.shape == (2, 3, 2)
    nothing, books = compress(vectors.limit(0), "id", "vector")
    assert nothing.count() == 0 and books.size == 0


def test_equal_distances_go_to_the_first_entry(spark):
    vectors = spark.createDataFrame([(k, [x / 4096]) for k, x in enumerate((0, 2, 1, 1))], "id long, vector array<double>")
    found, books = compress(vectors, "id", "vector", parts=1, entries=2, rounds=0)
    assert [r["code"] for r in found.orderBy("id").collect()] == ["00", "01", "00", "00"]
    assert np.array_equal(books, [[[0], [2]]])
    assert found.agg({"error": "sum"}).first()[0] == pytest.approx(2)
