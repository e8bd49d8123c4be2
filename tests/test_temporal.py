"""Joins in time against plain loops, with a key that holds most rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lendlens.operators import temporal
from lendlens.operators.temporal import interval_join, last_before, running_before
from lendlens.plans import collections, journeys, stages
from lendlens.sources.tables import LendingData

START = dt.datetime(2025, 1, 1)


def moments(seed: int, count: int) -> list[tuple]:
    """Rows (id, key, time): one key holds two thirds, some keys and times are null, and times repeat."""
    rng = random.Random(seed)
    key = lambda: rng.choice(["hot", "hot", "hot", "hot", "a", None])
    return [(k, key(), None if rng.random() < 0.05 else START + dt.timedelta(hours=rng.randint(0, 4000))) for k in range(count)]


@pytest.mark.parametrize("open_end", [False, True])
def test_interval_join_finds_the_pairs_of_a_plain_loop(spark, open_end):
    points = moments(1, 400)
    spans = [(k, key, at, at and at + dt.timedelta(hours=random.Random(k).choice([-1, 0, 50, 900, 10**6]))) for k, key, at in moments(2, 60)]
    found = interval_join(
        spark.createDataFrame(points, "p long, key string, at timestamp"), spark.createDataFrame(spans, "s long, key string, start timestamp, end timestamp"),
        "key", "at", "start", None if open_end else "end")
    assert found.columns == ["key", "p", "at", "s", "start", "end"]
    expected = [(p, s) for p, k1, at in points for s, k2, a, b in spans if k1 and k1 == k2 and at and a and a <= at and (open_end or at <= b)]
    assert sorted((r["p"], r["s"]) for r in found.collect()) == sorted(expected)


def test_tasks_of_a_large_interval_join_follow_its_rows(spark, monkeypatch):
    points = spark.createDataFrame(moments(1, 400), "p long, key string, at timestamp")
    spans = spark.createDataFrame(moments(2, 60), "s long, key string, start timestamp")
    pairs = lambda df: sorted((r["p"], r["s"]) for r in df.collect())
    expected = pairs(interval_join(points, spans, "key", "at", "start", None))
    monkeypatch.setattr(temporal, "ROWS_PER_TASK", 10, raising=False)
    found = interval_join(points, spans, "key", "at", "start", None)
    assert found.rdd.getNumPartitions() > 30
    assert pairs(found) == expected


def test_interval_join_without_points_is_empty(spark):
    points = spark.createDataFrame([], "p long, key string, at timestamp")
    spans = spark.createDataFrame(moments(2, 60), "s long, key string, start timestamp")
    assert interval_join(points, spans, "key", "at", "start", None).count() == 0


def test_interval_join_reads_points_once_and_spreads_a_hot_key(spark, sf001):
    data = LendingData(spark, sf001)
    current = journeys.offer_current(data.offers)
    joined = journeys.journey_stage_events(current, data.events)
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("app_events.parquet") == 1
    events = data.events.where("customer_id is not null")
    days = events.groupBy("customer_id", F.floor(F.unix_date(F.to_date("event_time")) / 7)).count()
    assert days.agg(F.max("count")).first()[0] < events.count() / 20


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cut_spans_are_not_sent_whole_to_every_task(spark, sf0001):
    data = LendingData(spark, sf0001)
    timeline = journeys.notification_timeline(journeys.offer_current(data.offers), journeys.notification_normalize(data.messages))
    assert executed_plan(timeline).count("SortMergeJoin [customer_id") == 2


def journey_rows(spark):
    """Made-up offers and events: the events repeat, and one lies in the windows of two offers."""
    day = lambda n: START + dt.timedelta(days=n)
    offers = spark.createDataFrame(
        [("o1", "a", day(0), day(40), None), ("o2", "a", day(20), day(60), day(50)), ("o3", "b", day(0), day(9), None)],
        "loan_offer_id string, customer_id string, created_at timestamp, expires_at timestamp, agreement_agreed_at timestamp")
    seen = [("a", 5, "s1"), ("a", 30, "s1"), ("a", 30, "s2"), ("b", 10, "s3")]
    rows = [(day(n), c, "Loan Banner Viewed", s, "ios", [("screen", ("x",))], day(n)) for c, n, s in seen * 3]
    return offers, spark.createDataFrame(rows, "event_time timestamp, customer_id string, event_name string, session_id string, device_platform string, "
                                               "event_props array<struct<key:string,value:struct<string_value:string>>>, ingested_at timestamp")


def test_journey_events_are_dealt_out_once(spark):
    staged = journeys.journey_stage_events(*journey_rows(spark))
    plan = executed_plan(staged)
    assert plan.count("Exchange hashpartitioning") == 2 and "Broadcast" not in plan
    assert sorted((r["loan_offer_id"], r["session_id"], (r["event_time"] - START).days) for r in staged.collect()) == [
        ("o1", "s1", 5), ("o1", "s1", 30), ("o1", "s2", 30), ("o2", "s1", 30), ("o2", "s2", 30)]


def test_stage_features_hold_no_cut_windows_in_a_task(spark):
    offers, events = journey_rows(spark)
    features = journeys.journey_stage_features(offers, journeys.journey_stage_events(offers, events))
    assert "SortMergeJoin [customer_id" in executed_plan(features)
    assert {r["loan_offer_id"]: r["total_entry"] for r in features.collect()} == {"o1": 3, "o2": 2, "o3": 0}


def test_call_features_clean_the_call_log_once(spark, sf001, monkeypatch):
    cleaned = []
    monkeypatch.setattr(collections, "call_detail_clean", lambda calls, clean=collections.call_detail_clean: cleaned.append(1) or clean(calls))
    store = spark.conf.get("spark.checkpoint.dir")
    spark.conf.set("spark.lendlens.store", f"{store}/call-log-test")
    try:
        features = stages.collection_features(spark, sf001)
        detail = stages.call_detail(spark, sf001)
        assert features.count() > 0 and detail.count() > 0
    finally:
        spark.conf.unset("spark.lendlens.store")
    assert len(cleaned) == 1


def test_last_before_equals_a_plain_loop(spark):
    rows, events = moments(3, 200), [(key, at, f"c{k % 3}") for k, key, at in moments(4, 150)]
    found = last_before(
        spark.createDataFrame(rows, "id long, key string, at timestamp"), spark.createDataFrame(events, "key string, event_at timestamp, channel string"), "key", "at", "event_at", ["channel"])
    def newest(key, at):
        own = [(e, c) for k, e, c in events if key and k == key and at and e and e <= at]
        return min((c, e) for e, c in own if e == max(own)[0]) if own else None
    assert {r["id"]: r["last"] and (r["last"]["channel"], r["last"]["event_at"]) for r in found.collect()} == {k: newest(key, at) for k, key, at in rows}


def test_running_before_uses_only_earlier_days(spark):
    rows = spark.createDataFrame(moments(5, 200), "id long, key string, at timestamp").select("id", "key", F.to_date("at").alias("day"))
    events = [(key, at.date(), k) for k, key, at in moments(6, 300) if at]
    daily = spark.createDataFrame(events, "key string, day date, n long").groupBy("key", "day").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
    found = running_before(rows, daily, "key", "day", {"n": F.sum, "most": F.max}, [30, None]).collect()
    assert len(found) == 200
    for r in found:
        own = [(r["day"] - d).days for k, d, _ in events if r["day"] and r["key"] and r["key"] == k and d < r["day"]]
        values = [n for k, d, n in events if r["day"] and r["key"] and r["key"] == k and d < r["day"]]
        assert r["n_before"] == (sum(values) if own else None) and r["most_before"] == (max(values) if own else None)
        assert r["n_30d"] == (sum(n for n, ago in zip(values, own, strict=True) if ago <= 30) if any(ago <= 30 for ago in own) else None)


def test_every_agreed_offer_has_a_row(spark, odd):
    data = LendingData(spark, odd)
    current = journeys.offer_current(data.offers)
    found = journeys.last_touch_latency(current, journeys.notification_normalize(data.messages))
    agreed = current.where("agreement_agreed_at is not null")
    assert sorted(r[0] for r in found.select("loan_offer_id").collect()) == sorted(r[0] for r in agreed.select("loan_offer_id").collect())
    assert agreed.where("customer_id is null").count() > 0
