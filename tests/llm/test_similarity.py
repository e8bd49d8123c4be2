"""Near and exact duplicates, benchmark items in documents, and licences, on small rows made up for the tests."""

import hashlib
import random
import re
import textwrap
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from lendlens.llm import licence_lookup as licence_lookup_module
from lendlens.llm.components import connected_components
from lendlens.llm.decontamination import contained_items, hits_needed
from lendlens.llm.exact_duplicates import _compared, directory, exact_duplicates
from lendlens.llm.licence_lookup import known_licences, licence_lookup
from lendlens.llm.near_duplicates import near_duplicates, prefix_length

WORDS = [f"w{k}" for k in range(400)]


def prose(seed: int, size: int = 60) -> list[str]:
    return random.Random(seed).choices(WORDS, k=size)


def runs(text: str | None) -> set[tuple]:
    found = re.findall(r"[^\W_]+", (text or "").lower())
    size = min(5, len(found))
    return {tuple(found[k : k + size]) for k in range(len(found) - size + 1)} if found else set()


def edited(words: list[str], *places: int) -> str:
    return " ".join("changed" if k in places else w for k, w in enumerate(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base, other = prose(1), prose(2)
    rows = [edited(base), edited(base), edited(base, 59), edited(base, 0), edited(base, 0, 59), edited(base, 1), edited(base, 58), edited(base, 30)]
    rows += [edited(other), edited(other, 20, 40), edited(other).upper() + "!", "one two", "One, two.", "one", "", None, "", "?!", "?!", "!"]
    rows += [edited(prose(s)) for s in range(3, 12)] + [" ".join(prose(99, 6000)), " ".join(prose(99, 6000)[:5500])]
    quoted = prose(100)
    rows += [" ".join(f'"{w}"' if k % 9 == 0 else w for k, w in enumerate(quoted)), " ".join(f"\u201c{w}\u201d" if k % 9 == 0 else w for k, w in enumerate(quoted))]
    rows += ["\u00a0".join(quoted), " \u2014 ".join(quoted) + "\u2026", "\u201c\u2026\u201d"]
    clauses = [chr(0x4E00 + 7 * k) * 3 for k in range(40)]
    rows += ["\uff0c".join(clauses) + "\u3002", "\u3001".join([*clauses[:-1], "\u4e8c"])]
    return list(enumerate(rows)) + [(0, rows[0])]


@pytest.mark.parametrize("block", [512, 3])
def test_near_duplicates_equal_brute_force(spark, texts, block):
    unique = texts[:-1]
    frame = spark.createDataFrame([(k, t, "x") for k, t in unique], "id long, text string, links string")
    found = {r["id"]: r for r in near_duplicates(frame, block=block).collect()}
    sets = {k: runs(t) for k, t in unique}

    def alike(a, b):
        if not sets[a] and not sets[b]:
            return (dict(unique)[a] or "") == (dict(unique)[b] or "")
        return len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])

    links, group = dict.fromkeys(sets, 0), {k: k for k in sets}
    for a, b in combinations(sets, 2):
        if alike(a, b):
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    assert {k: (r["links"], r["class_id"]) for k, r in found.items()} == {k: (links[k], group[k]) for k in sets}


def test_repeated_rows_and_empty_table(spark, texts):
    frame = spark.createDataFrame(texts, "id long, text string")
    assert near_duplicates(frame).count() == len(texts)
    assert near_duplicates(frame.limit(0)).count() == 0
    assert exact_duplicates(frame.limit(0)).count() == 0


def test_prefix_is_the_longest_that_meets_the_recall():
    length = prefix_length(0.8, 0.99, 16, 8)
    assert 1 - (1 - 0.8**length) ** 16 >= 0.99 > 1 - (1 - 0.8 ** (length + 1)) ** 16


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 200)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)}


def test_exact_duplicates_equal_brute_force(spark, texts):
    rows = [*texts, (50, "ÀB"), (51, "àb"), (52, "Àb"), (None, "ÀB"), (None, "alone"), (53, "x" * 100_000), (54, "X" * 100_000)]
    frame = spark.createDataFrame([(k, t, 1) for k, t in rows], "id long, text string, digest int").repartition(5)
    folded = [(k, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for k, t in rows]
    expected = []
    for k, t in folded:
        ids = [i for i, other in folded if other == t]
        expected.append((k, max((i for i in ids if i is not None), default=None), len(ids), hashlib.sha256(t.encode()).digest()))
    found = [(r["id"], r["keep_id"], r["group_size"], bytes(r["digest"])) for r in exact_duplicates(frame, bucket_bytes=1000).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_colliding_keys_are_told_apart_by_their_bytes():
    rows = pa.table({"bucket": [0] * 4, "key": [5, 5, 5, 6], "text": [b"a", b"b", b"a", b"a"], "keep_id": [1, 2, 3, 4], "copies": [1, 2, 3, 4]})
    found = [tuple(r.values())[1:] for batch in _compared(iter(rows.to_batches(max_chunksize=2))) for r in batch.to_pylist()]
    assert found == [(3, 4), (2, 2), (4, 4)]


def test_directory_splits_only_overfull_buckets():
    loads = np.array([9, 9, 1, 1, 1, 1, 1, 1])
    assert directory(loads, 10).tolist() == [0, 1, 2, 4]
    assert directory(loads, 100).tolist() == [0]
    assert directory(loads, 5).tolist() == [0, 1, 2, 4]


def test_contained_items_equal_brute_force(spark):
    items = [(k, " ".join(prose(k, 12 + 5 * k))) for k in range(8)] + [(8, "too short"), (9, None)]
    long = prose(50, 3000)
    documents = [(k, " ".join(long[: 40 * k] + prose(k, 12 + 5 * k) + long[40 * k :])) for k in range(8)]
    documents += [(20, edited(prose(7, 47), 20)), (21, edited(prose(7, 47), 10, 30)), (22, " ".join(prose(6, 42)[:30])), (23, " ".join(long)), (24, ""), (25, None), (None, items[0][1])]
    found = contained_items(
        spark.createDataFrame([(*d, 1) for d in documents] + [(*documents[0], 1)], "doc_id long, text string, item_id int"),
        spark.createDataFrame([*items, items[0]], "item_id long, text string")).collect()
    share = {(d, i): len(runs(t) & runs(x)) / len(runs(x)) for d, t in documents for i, x in items if i < 8 and d is not None}
    assert {(r["doc_id"], r["item_id"]): r["containment"] for r in found} == {k: pytest.approx(v) for k, v in share.items() if v >= 0.8}
    assert len(found) == len({(r["doc_id"], r["item_id"]) for r in found})


def test_hits_needed_leave_few_items_unfound():
    assert hits_needed(1) == 1
    assert 5 <= hits_needed(16) <= 8


def test_licences_match_in_other_case_spelling_and_wrapping(spark):
    known = {r["licence"]: r["text"] for r in known_licences(spark).collect()}
    mit = known_text(spark, "MIT License")
    documents = [
        (1, mit.replace("<year> <copyright holders>", "2031 Somebody").replace("Permission is hereby", "PERMISSION is\n hereby")), (2, "My text.\n\n" + "Released under the MIT Licence\nMore text"),
        (3, "Licensed under the Apache License, Version 2.0."), (4, "nothing of that kind"), (5, ""), (6, None), (7, "mentions that it is released under the MIT License. Indeed"),
    ]
    found = {r["doc_id"]: (r["licence"], r["notices"]) for r in licence_lookup(spark.createDataFrame(documents, "doc_id long, text string"), known_licences(spark)).collect()}
    assert found[1][0] == "MIT"
    assert found[2] == (None, ["MIT"])
    assert found[3] == ("Apache-2.0", ["Apache-2.0"])
    assert [found[k] for k in (4, 5, 6, 7)] == [(None, [])] * 4
    assert "BSD-2-Clause" in known


def test_full_licences_and_file_headers_are_known(spark):
    folder = Path(licence_lookup_module.__file__).parent / "licences"
    full = {name: (folder / f"{name}.txt").read_text() for name in ("Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "BSD-3-Clause", "CC0-1.0")}
    apache = full["Apache-2.0"].partition("[name of copyright owner]\n")[2]
    gpl = "   This program is free" + full["GPL-3.0-only"].partition("This program is free")[2].partition("Also add")[0]
    source = "\n".join(f"# {line.strip()}" for line in apache.strip().splitlines()) + "\nimport os\n"
    moved = full["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")
    bsd = "BSD 3-Clause License\n\nCopyright (c) 2031, Somebody\nAll rights reserved.\n" + full["BSD-3-Clause"].partition("\n")[2]
    short = full["Apache-2.0"].partition("APPENDIX")[0]
    documents = [*full.values(), moved, bsd, short, apache, gpl, source, "/*\n" + gpl + " */\nint main() {}", "// SPDX-License-Identifier: MPL-2.0\nint x;"]
    frame = spark.createDataFrame(list(enumerate(documents)), "doc_id int, text string")
    found = [(r["licence"], r["notices"]) for r in licence_lookup(frame, known_licences(spark)).orderBy("doc_id").collect()]
    assert [licence for licence, _ in found] == [*full, "GPL-2.0-only", "BSD-3-Clause", "Apache-2.0", "Apache-2.0", "GPL-3.0-or-later", None, None, None]
    assert [notices for _, notices in found[-3:]] == [["Apache-2.0"], ["GPL-3.0-or-later"], ["MPL-2.0"]]


def known_text(spark, start: str) -> str:
    return next(r["text"] for r in known_licences(spark).collect() if r["text"].startswith(start))


def test_full_licences_are_found_at_any_line_width(spark):
    folder = Path(licence_lookup_module.__file__).parent / "licences"
    rows, names = [], []
    for path in sorted(folder.glob("*.txt")):
        paragraphs = re.split(r"\n[ \t]*\n", path.read_text(encoding="utf-8"))
        for width in (40, 72, 100, 100_000):
            rows.append((len(rows), "\n\n".join(textwrap.fill(p, width, break_long_words=False) for p in paragraphs)))
            names.append(path.stem.partition("_")[0])
    rows.append((len(rows), "Copyright 2020 Someone\nReleased under the MIT License."))
    found = {r["doc_id"]: r for r in licence_lookup(spark.createDataFrame(rows, "doc_id long, text string"), known_licences(spark)).collect()}
    assert [(k, found[k]["licence"]) for k in range(len(names)) if found[k]["licence"] != names[k]] == []
    assert found[len(names)]["notices"] == ["MIT"]
    assert licence_lookup(spark.createDataFrame(rows[:1], "doc_id long, text string").limit(0), known_licences(spark)).count() == 0
