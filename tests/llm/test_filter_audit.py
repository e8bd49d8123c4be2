"""The filter audit against a plain run of the filters over every document in every order."""

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from lendlens.llm.filter_audit import COUNTS, build_filter_audit, failed_text_filters, filter_audit, is_repeat
from lendlens.llm.shared import table


def failures_by_hand(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return "".join(k for k, failed in checks.items() if failed)


def audit_by_hand(documents: list[tuple[str, str, bool, bool]], filters: str) -> dict[tuple, tuple]:
    """``documents``: part, failed filters, good, toxic."""
    out, total = {}, Counter()
    for part in {d[0] for d in documents}:
        for order in permutations(filters):
            left = [d for d in documents if d[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                now = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                unique = sum(d[1] == letter for d in documents if d[0] == part)
                out[part, "".join(order), step] = (len(left), len(now), sum(letter in d[1] for d in gone), unique, sum(d[2] for d in now), sum(d[3] for d in now))
                total[part, letter] += len(now)
                gone += now
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def as_dict(audit) -> dict[tuple, tuple]:
    return {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in (*COUNTS, "shapley")) for r in audit.collect()}


def check_folder(spark, folder):
    documents = table(spark, folder, "documents").toPandas().sort_values("doc_id")
    labels = table(spark, folder, "labels").toPandas().set_index("doc_id")
    seen, rows = set(), []
    for doc in documents.itertuples():
        text = doc.text or ""
        label = labels.loc[doc.doc_id] if doc.doc_id in labels.index else {"quality": 0, "toxic": 0}
        rows.append((doc.source or "", failures_by_hand(text) + ("E" if text in seen else ""), label["quality"] == 1, label["toxic"] == 1))
        seen.add(text)
    assert as_dict(build_filter_audit(spark, folder)) == audit_by_hand(rows, "ABCDE")


def test_audit_of_the_samples_equals_a_plain_run(spark, sf001, odd):
    check_folder(spark, sf001)
    check_folder(spark, odd)


def test_text_filters_on_odd_texts(spark):
    texts = [None, "", "  \x0b\t", "A", "é" * 19 + "A", "é" * 20 + "A", "a b c|", "w " * 60, " ".join(f"w{k}" for k in range(50)), " ".join(f"w{k % 65}" for k in range(100)), " ".join(f"w{k % 64}" for k in range(100)), "\U0001f600" * 19 + "A", "x y " * 200_000]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", failed_text_filters(F.col("text")).alias("failed")).collect()
    assert [r["failed"] for r in found] == [failures_by_hand(t or "") for t in texts]


def test_repeats_and_parts_of_odd_rows(spark):
    rows = [(1, "x"), (1, "x"), (2, "x"), (None, "x"), (None, "y"), (5, None), (4, None), (3, "z")]
    found = is_repeat(spark.createDataFrame(rows, "id long, content string"), "id", "content").collect()
    assert sorted((r["id"] or 0, r["repeat"]) for r in found) == [(0, False), (0, False), (1, False), (1, False), (2, True), (3, False), (4, False), (5, True)]

    rows = [(None, "A", None, True, 1), (None, "AB", True, None, 2), ("p", "", True, True, 3), ("p", "B", False, False, 4)]
    documents = spark.createDataFrame(rows, "part string, failed string, good boolean, toxic boolean, shapley int")
    assert as_dict(filter_audit(documents, "AB")) == audit_by_hand([(p, f, bool(g), bool(t)) for p, f, g, t, _ in rows], "AB")
    assert filter_audit(documents.limit(0), "AB").count() == 0
