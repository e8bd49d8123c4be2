"""Scan, set and label helpers on small hand-built frames."""

from __future__ import annotations

import datetime as dt

from lendlens.functions.text import format_amount, sort_label
from lendlens.operators.scans import not_in, scan_latest_snapshot, scan_month_ends, stack_shards

D = dt.date


def test_month_ends_and_latest(spark):
    df = spark.createDataFrame([(D(2025, 1, 31),), (D(2025, 2, 14),), (D(2025, 2, 28),), (D(2025, 3, 5),)], "d date")
    assert [r.d for r in scan_month_ends(df, "d", D(2025, 1, 1), D(2025, 3, 5)).orderBy("d").collect()] == [
        D(2025, 1, 31), D(2025, 2, 28), D(2025, 3, 5)]
    assert [r.d for r in scan_latest_snapshot(df, "d").collect()] == [D(2025, 3, 5)]


def test_not_in_follows_sql_null_rules(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a",)], "k string")
    assert [r.k for r in not_in(left, right, "k").collect()] == ["b"]
    with_null = spark.createDataFrame([("a",), (None,)], "k string")
    assert not_in(left, with_null, "k").count() == 0


def test_stack_shards_tags_and_fills(spark):
    a = spark.createDataFrame([(1, "x")], "v int, s string")
    b = spark.createDataFrame([(2,)], "v int")
    rows = sorted(stack_shards({"2025-09": a, "2025-10": b}, "period").collect(), key=lambda r: r.v)
    assert [(r.v, r.s, r.period) for r in rows] == [(1, "x", "2025-09"), (2, None, "2025-10")]


def test_sort_label_and_format_amount(spark):
    df = spark.createDataFrame([("new",), ("carry over",), ("other",), (None,)], "s string")
    got = [r.l for r in df.select(sort_label("s", ["new", "carry over"]).alias("l")).collect()]
    assert got == ["1.new", "2.carry over", "3.other", None]
    amt = spark.createDataFrame([(5_000_000.0,)], "a double").select(format_amount("a").alias("t")).first().t
    assert amt == "Rp 5,000,000"
