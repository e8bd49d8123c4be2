"""Mixing, sharding, web pages, archives and classifiers of the corpus operators."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.llm import quality, toxicity
from lendlens.llm.curriculum import area, build_curriculum, curriculum, ramped, targets, word_count
from lendlens.llm.main_text import main_text, page_lines, shared_lines
from lendlens.llm.sharding import deal, shard
from lendlens.llm.shared import table
from lendlens.llm.warc import page_records, register


def test_targets_share_all_words_within_the_limit_of_passes():
    sizes = {"a": 100, "b": 1000, None: 10, "empty": 0}
    wanted = targets(sizes, {"a": [(0, 5), (1, 5)], "b": [(0, 1), (1, 1)], None: [(0, 0), (1, 8)], "empty": [(0, 1), (1, 1)]})
    assert wanted == {"a": 300, None: 30, "empty": 0, "b": 780}


def test_documents_are_due_when_the_schedule_asks_for_them(spark):
    rows = [(k, "late" if k % 2 else "even", 10) for k in range(4000)]
    schedules = {"late": [(0.0, 0.0), (1.0, 2.0)], "even": [(0.0, 1.0), (0.5, 1.0), (1.0, 1.0)]}
    visits = curriculum(spark.createDataFrame(rows, "doc_id long, source string, size long"), schedules).select("source", F.explode("visits").alias("v")).select("source", "v.*").toPandas()
    for source, early in (("late", 0.25), ("even", 0.5)):
        own = visits[visits["source"] == source]
        assert own["words"].sum() == 20000
        assert own[own["time"] <= 0.5]["words"].sum() / 20000 == pytest.approx(early, abs=0.01)


def test_mix_of_the_sample_meets_its_targets(spark, sf001):
    first, again = (build_curriculum(spark, sf001).toPandas() for _ in range(2))
    assert first.equals(again)
    by_source = first.merge(table(spark, sf001, "documents").select("doc_id", "source").toPandas()).groupby("source").agg({"taken": "sum", "target": "first", "size": "sum", "source_size": "first"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 1).all()
    assert (by_source["size"] == by_source["source_size"]).all()
    assert (first["taken"] <= 3 * first["size"]).all()
    assert first["taken"].sum() == pytest.approx(first["size"].sum(), abs=20)


def test_mix_of_odd_rows(spark):
    rows = [(1, None, "a b"), (1, None, "a b"), (None, "x", None), (2, "x", ""), (3, "x", "c d e\x0bf")]
    sized = spark.createDataFrame(rows, "doc_id long, source string, text string").select("doc_id", "source", word_count(F.col("text")).alias("size"), F.lit(1).alias("extra"))
    found = curriculum(sized, ramped([None, "x"])).collect()
    assert sorted(r["size"] for r in found) == [0, 0, 2, 2, 3]
    assert [len(r["visits"]) for r in found if r["size"] == 0] == [1, 1]
    assert curriculum(sized.limit(0), {}).count() == 0
    assert area([(0, 1), (1, 3)]) == 2


def test_shards_are_even_gapless_and_keep_groups(spark):
    rng = random.Random(5)
    rows = [(k, rng.randint(10, 200), "hot" if k % 3 == 0 else f"g{k // 4}") for k in range(6000)] + [(-1, 5000, "large")]
    found = shard(spark.createDataFrame(rows, "id long, size long, group string"), F.col("size"), F.col("group"), F.col("id"), shards=12).toPandas()
    assert sorted(found["id"]) == sorted(r[0] for r in rows)
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 12
    assert abs(sizes - sizes.mean()).max() < 0.06 * sizes.mean() + 5000
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard")["slot"])
    spread = found[found["group"] != "hot"].groupby("group")["shard"].nunique()
    assert (spread == 1).all()
    assert found[found["group"] == "hot"]["shard"].nunique() >= 4


def test_a_group_that_fits_into_a_shard_is_never_split(spark):
    # A shard holds about 1,000; the groups take up to all of one.
    groups = {"a": 950, "b": 600, "c": 550, "d": 300, "e": 60}
    rows = [(k, g) for g, n in groups.items() for k in range(n)] + [(k, f"single{k}") for k in range(5540)]
    found = shard(spark.createDataFrame(rows, "id long, group string"), F.lit(1), F.col("group"), F.col("id"), shards=8).toPandas()
    assert len(found) == len(rows)
    assert (found.groupby("group")["shard"].nunique() == 1).all()
    sizes = found.groupby("shard").size()
    assert len(sizes) == 8 and abs(sizes - 1000).max() <= 5
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard")["slot"])


def test_dealing_levels_the_shards():
    places, filled = deal({7: 90, 8: 60, 9: 50}, 300, 3)
    assert places == {7: 0, 8: 1, 9: 2}
    assert filled.tolist() == pytest.approx([10, 50, 100])
    places, filled = deal({1: 10, 2: 10, 3: 10, 4: 10}, 41, 3)
    assert sorted(places.values()) == [0, 0, 1, 2] and filled.tolist() == pytest.approx([0, 0.5, 1])


def test_shards_of_few_equal_or_no_rows(spark):
    same = spark.createDataFrame([(1, "x")] * 5, "id long, shard string")
    found = shard(same, F.lit(1), F.col("shard"), F.col("id"), shards=3).toPandas()
    assert len(found) == 5
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard")["slot"])
    assert shard(same.limit(0), F.lit(1), F.col("shard"), F.col("id")).count() == 0


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
<article><h1>Head&amp;line</h1><p>One <b>bold</b>
 word.<br>Next<p>Two &lt; three</p><div class="comments"><div>me too</div></div><aside>see also</aside><p>End</p></article><div class="ad">Buy</div><footer>&copy;</footer></body></html>"""


def test_a_marked_article_is_the_main_text():
    assert page_lines(PAGE) == (True, ["Head&line", "One bold word. Next", "Two < three", "End"])
    assert page_lines(None) == page_lines("") == (False, [])
    assert page_lines("<article><p>cut off &am") == (True, ["cut off &am"])


@pytest.mark.parametrize("page", [
    '<div class="layout with-sidebar"><div>Menu</div><article><p>A<p>B</article></div>',
    '<div class="layout sidebar"><div>Menu</div><article><p>A</p><p>B</p></article><div>Menu</div></div><div>Outside</div>',
    '<article class="post has-comments"><p>A</p><p>B</p></article>',
    '<article class="post notice"><p>A</p><p>B</p><div class="comments"><article>no</article></div></article>',
    '<form action="/"><nav>Menu</nav><article><p>A</p><p>B</p></article></form><div>Outside</div>',
    '<main><form><article class="notice"><p>A</p><p>B</p></article></form></main>',
    '<article><p class="notice">no<p>A<p>B</article>',
    '<article><ul><li class="ad">no<ul><li>no</ul><li>A<li>B</ul></article>',
    '<article><div><p class="notice">no</div>A<p>B</article>',
    '<article><p>A</p><p>B</p></article><div class="comments"><article>a comment that is longer</article></div>',
    '<main><p>A</p><div class="cookie-banner">no</div><p>B</p></main><aside><article>another story</article></aside>',
])
def test_the_article_outlives_what_stands_around_it(page):
    assert page_lines(f"<html><body>{page}</body></html>") == (True, ["A", "B"])


def test_a_form_around_the_whole_page_is_no_form():
    assert page_lines('<body><form id="f"><div>A</div><nav>Menu</nav><div>B</div></form></body>') == (False, ["A", "B"])
    assert page_lines('<body><div>A</div><form><div><input type="hidden" name="__VIEWSTATE" value=""></div><p>B</p></form></body>') == (False, ["A", "B"])
    assert page_lines("<body><div>A</div><form><p>Search</p></form></body>") == (False, ["A"])


def test_shared_lines_are_a_longest_common_subsequence():
    assert shared_lines("abcbdab", "bdcaba") in [{1, 2, 3, 5}, {1, 2, 5, 6}, {1, 3, 5, 6}, {1, 4, 5, 6}, {3, 4, 5, 6}]
    assert shared_lines("ab", "") == shared_lines("", "ab") == set()


def test_neighbouring_pages_lose_what_they_share(spark):
    plain = "<body><div>Site name</div><div>Story {0} begins.</div><div>Story {0} ends.</div><div>All rights reserved</div></body>"
    rows = [(k, f"http://h.example/news/{k}", plain.format(k)) for k in range(4)] + [(4, "http://other.example/", plain.format(4)), (5, None, None), (6, "http://h.example/a", PAGE), (7, "x", plain.format(0))]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string").coalesce(1)).collect()}
    assert [found[k] for k in range(4)] == [f"Story {k} begins.\nStory {k} ends." for k in range(4)]
    assert found[4].startswith("Site name")
    assert found[5] == ""
    assert found[6].endswith("End")
    assert len(found) == len(rows)


def test_neighbours_meet_across_ranges(spark):
    rows = [(k, f"http://h.example/{k:03}", f"<div>Site name</div><div>Story {k}</div><div>{'Odd' if k % 2 else 'Even'} footer {k // 2}</div>") for k in range(9)]
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert found == {k: f"Story {k}\n{'Odd' if k % 2 else 'Even'} footer {k // 2}" for k in range(9)}


def test_archives_give_back_every_page(spark, tmp_path):
    big, other = "<p>é</p>" * 300, "<p>z</p>" * 40000
    rows = [(1, "http://a/1", big), (2, "http://a/2", big), (3, None, "small"), (4, "http://a/4", "small"), (5, "http://a/5", None), (6, "u\r\nx", other), (7, "http://a/7", big), (8, "http://a/8", "\r\n\r\n" + other)]
    register(spark)
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, payload int").repartition(3)
    page_records(pages).write.format("warc").mode("append").save(str(tmp_path))
    read = spark.read.format("warc").load(str(tmp_path))
    found = {r["record_id"]: r for r in read.collect()}
    assert {k: found[f"<urn:page:{k}>"]["record_type"] for k, *_ in rows} == {k: "revisit" if k in (1, 2) else "response" for k, *_ in rows}
    assert found["<urn:page:1>"]["refers_to"] == "<urn:page:7>"
    assert found["<urn:page:1>"]["payload_bytes"] == len(big.encode())
    assert {k: bytes(found[f"<urn:page:{k}>"]["payload"]) for k in (3, 4, 5, 6, 7, 8)} == {k: (h or "").encode() for k, _, h in rows if k > 2}
    assert read.where("record_type = 'revisit'").count() == 2
    assert read.where(F.col("target_uri").isin("http://a/4", "http://a/5")).count() == 2
    heads = spark.read.format("warc").option("payload", "false").load(str(tmp_path)).collect()
    assert len(heads) == len(rows) and all(r["payload"] is None for r in heads)


def accuracy(scores: dict, labels: dict, folds) -> float:
    own = [k for k in labels if k in scores and folds(k)]
    return sum((scores[k] >= 0.5) == bool(labels[k]) for k in own) / len(own)


def test_toxicity_of_held_out_documents(spark, large):
    found = toxicity.build_toxicity(spark, large).toPandas()
    labels = {r["doc_id"]: r["toxic"] for r in table(spark, large, "labels").collect()}
    held = found[found["held_out"] & found["doc_id"].isin(labels.keys())]
    truth = held["doc_id"].map(labels)
    hits = ((held["predicted"] == 1) & (truth == 1)).sum()
    assert hits / (truth == 1).sum() > 0.7
    assert hits / (held["predicted"] == 1).sum() > 0.95


def test_toxicity_risk_is_bounded_and_empty_texts_score_low():
    toxic, clean = [{"bad", f"x{k}"} for k in range(40)], [{f"y{k}"} for k in range(360)] + [{"bad", f"z{k}"} for k in range(40)]
    names = toxicity.common_terms(toxic)
    assert "bad " in names and "x1 " not in names
    model = toxicity.fit(names, (np.full(len(names), 40), 400), toxic, clean)
    low, high, none = model.scores(["fine", "BAD news", None])
    assert low < 0.2 and none == low and high > 0.8
    assert toxicity.fit([], (np.empty(0), 0), [], []).scores(["x"])[0] < 0.2


def test_toxicity_counts_terms_over_all_documents(spark):
    texts = ["Bad bad word", "badly", None, "", "a word"] * 30
    documents = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    counts, total = toxicity.corpus_counts(documents, ["bad ", "badl", "none ", "word "])
    assert counts.tolist() == [30, 30, 0, 60] and total == 150
    assert toxicity.corpus_counts(documents.limit(0), ["bad "])[1] == 0


def test_toxicity_without_confirmed_texts_or_documents(spark):
    documents = spark.createDataFrame([(1, "x"), (2, None), (None, "y")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    for rows in (documents, documents.limit(0)):
        assert toxicity.train(rows, labels).weights == {}


def test_quality_of_held_out_documents(spark, large):
    documents, labels = table(spark, large, "documents"), table(spark, large, "labels")
    held = toxicity.held_out(F.col("doc_id"))
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(documents, labels.where(~held)).collect()}
    assert len(scores) == documents.count()
    truth = {r["doc_id"]: r["quality"] for r in labels.where(held).collect()}
    assert accuracy(scores, truth, lambda k: True) > 0.97


def test_quality_of_odd_rows(spark):
    rows = [(1, "good text here", "s", "en", 14), (2, None, None, None, None), (3, "", "s", None, 0), (1, "good text here", "s", "en", 14)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in quality.quality_scores(documents, nothing).collect()] == [0.5] * 4
    some = spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, quality int")
    assert quality.quality_scores(documents, some).count() == 4
    assert quality.quality_scores(documents.limit(0), some).count() == 0


def test_views_teach_each_other():
    rng = np.random.default_rng(3)
    labels = (rng.random(2060) < 0.5).astype(float)
    views = tuple(labels[:, None] * 3 + rng.normal(size=(2060, 4)) for _ in range(2))
    model = quality.co_train(tuple(v[:60] for v in views), labels[:60], tuple(v[60:] for v in views))
    assert ((model.scores(*(v[60:] for v in views)) >= 0.5) == labels[60:]).mean() > 0.97


def test_pipeline_keeps_clean_documents_and_its_decisions(spark, sf001):
    pipeline = pytest.importorskip("corpus_pipeline")
    documents = table(spark, sf001, "documents")
    result = pipeline.run(spark, sf001)
    assert result.columns == [*documents.columns, "shard", "slot"]
    kept = Counter(r["doc_id"] for r in result.select("doc_id").collect())
    assert len(kept) > 0.5 * documents.count()
    assert max(kept.values()) <= 4
    slots = defaultdict(list)
    for r in result.select("shard", "slot").collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pipeline_keeps_one_of_repeated_rows(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    rows = [("a", 1, "one two three four five six"), ("a", 1, "one two three four five six"), ("a", 2, "One two three four five six!"), ("b", 3, None), ("b", 3, None), ("b", 4, "alone"), ("b", None, "no id"), ("b", None, "no id")]
    kept = pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "source string, doc_id long, text string"), "")
    assert kept.columns == ["source", "doc_id", "text"]
    assert Counter(tuple(r) for r in kept.collect()) == Counter([rows[0], rows[3], rows[5], rows[6], rows[7]])
