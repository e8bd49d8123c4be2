"""Hand-built rows for the rules that are easy to get wrong: boundaries, ties, nulls and worked examples."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from lendlens.operators.relational import asc, desc, global_row_number, top_row, top_ties
from lendlens.plans import offers, portfolio, scores
from lendlens.plans.collections import call_detail_clean, call_segment_features, cohort_calls, reminder_features

D = dt.date
TS = dt.datetime


def _offers(spark, rows):
    from lendlens.sources.schemas import SCHEMAS

    return spark.createDataFrame(rows, SCHEMAS["loan_offers"])


def _offer(bd, oid, cust, created, expires, status="ENABLED", agreed=None, inst="5000000", od=None,
           updated=None, product="INSTALLMENT_LOAN"):
    return (bd, oid, cust, status, product, "L", inst, od, created, updated or created, expires, agreed, False, created)


def test_key_date_and_source(spark):
    rows = [
        # Created 31 Jan, expires 1 Feb: one calendar month apart, so the key date is the creation date.
        _offer(D(2025, 1, 31), "o1", "c1", TS(2025, 1, 31, 10), TS(2025, 2, 1, 10)),
        # Created 5 Jan, expires 5 Apr, seen 31 Mar: key date is expiry minus a month; carried over.
        _offer(D(2025, 3, 31), "o2", "c2", TS(2025, 1, 5, 10), TS(2025, 4, 5, 10)),
    ]
    snap = {r.loan_offer_id: r for r in offers.offer_active_snapshot(_offers(spark, rows)).collect()}
    assert snap["o1"].key_date == D(2025, 1, 31) and snap["o1"].source == "new"
    assert snap["o2"].key_date == D(2025, 3, 5) and snap["o2"].source == "carry over"


def test_snapshot_keeps_tied_offers_and_parses_limits(spark):
    same = TS(2025, 2, 3, 9)
    rows = [
        _offer(D(2025, 2, 28), "a", "c1", same, TS(2025, 4, 1), inst=" 10000000.00 "),
        _offer(D(2025, 2, 28), "b", "c1", same, TS(2025, 4, 1), inst="0", od="7000000"),
        _offer(D(2025, 2, 28), "b", "c1", same, TS(2025, 4, 1), inst="0", od="7000000"),  # exact repeat
        _offer(D(2025, 2, 28), "c", "c1", TS(2025, 2, 1), TS(2025, 4, 1)),  # older, dropped
        _offer(D(2025, 2, 28), "d", None, same, TS(2025, 4, 1)),  # no customer, dropped
        _offer(D(2025, 2, 28), "e", "c2", same, TS(2025, 4, 1), inst="", od=""),  # no parsable limit
    ]
    snap = {r.loan_offer_id: r for r in offers.offer_active_snapshot(_offers(spark, rows)).collect()}
    assert set(snap) == {"a", "b", "e"}
    assert snap["a"].limit_offer == 10_000_000 and snap["b"].limit_offer == 7_000_000
    assert snap["e"].limit_offer is None


def test_limit_tiers(spark):
    df = spark.createDataFrame([(x,) for x in [4_999_999.0, 5e6, 10e6, 10_000_001.0, 20e6, 20e6 + 1, None]], "v double")
    got = [r.t for r in df.select(offers.limit_tier("v").alias("t")).collect()]
    assert got == ["<5M", "5-10M", "5-10M", "10-20M", "10-20M", ">20M", "Unknown"]


def test_top_row_and_top_ties(spark):
    df = spark.createDataFrame([("k", 1, "x"), ("k", 1, "y"), ("k", 0, "z"), ("j", 5, "w")], "k string, v int, p string")
    ties = sorted(r.p for r in top_ties(df, ["k"], [desc("v")]).where("k = 'k'").collect())
    one = top_row(df, ["k"], [desc("v")]).where("k = 'k'").collect()
    assert ties == ["x", "y"] and len(one) == 1 and one[0].p in ("x", "y")


def test_global_row_number_is_a_total_order(spark):
    df = spark.range(0, 500).select((F.col("id") % 7).alias("g"), F.col("id"))
    ranked = global_row_number(df, [desc("g"), asc("id")], "rank", partitions=4).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 501))
    assert [(r.g, r.id) for r in ranked] == sorted(((r.g, r.id) for r in ranked), key=lambda t: (-t[0], t[1]))


def test_dpd_buckets_and_grades(spark):
    df = spark.createDataFrame([(x,) for x in [None, 0, 30, 31, 150, 151, 181]], "dpd bigint")
    got = df.select(portfolio.dpd_buckets().alias("b"), portfolio.collectability_grade().alias("g")).collect()
    assert [r.b for r in got] == [0, 0, 1, 2, 5, 6, 7]
    assert [r.g for r in got] == [1, 1, 2, 2, 4, 5, 5]


def test_woe_worked_example(spark):
    counts = spark.createDataFrame(
        [("f", "b1", 188468, 3124), ("f", "b2", 25270, 962), ("f", "b3", 20854, 1084), ("f", "b4", 22362, 1799)],
        "feature string, bin string, good bigint, bad bigint",
    )
    woe = {r.bin: round(r.woe, 4) for r in scores.woe_iv_from_counts(counts).collect()}
    assert woe == {"b1": 0.4924, "b2": -0.3391, "b3": -0.6505, "b4": -1.0873}


def test_call_cleaning_formats_and_flags(spark):
    from lendlens.sources.schemas import SCHEMAS

    rows = [
        (D(2025, 3, 3), "2025-03-01", "10:15:00", " ln1 ", 2, "ptp ", None, "a", None, None, "MANUAL_X", "v1"),
        (D(2025, 3, 3), "02/03/2025", "2025-03-02 11:00:00", "LN1", 2, "No Answer", "Predictive dial", "a", "Main Phone",
         "TPC", "PREDICTIVE_X", "v1"),
        (D(2025, 3, 3), "", "2025-03-04 08:00:00", "LN1", 2, "Chat Read", None, None, None, "RPC", "WA_CHAT_X", "v1"),
        (D(2025, 3, 3), "", "09:00:00", "LN1", 2, "Whatever", None, None, None, "NO CONTACT", "ROBOCALL_X", "v1"),
    ]
    calls = spark.createDataFrame(rows, SCHEMAS["collection_calls"])
    got = call_detail_clean(calls).orderBy("call_ts").collect()
    by_status = {r.status.strip().upper(): r for r in got}
    ptp = by_status["PTP"]
    assert ptp.deal_reference == "LN1" and ptp.call_day == D(2025, 3, 1) and ptp.is_ptp and ptp.is_rpc
    assert ptp.status_category == "commitment_payment" and ptp.channel == "manual"
    na = by_status["NO ANSWER"]
    assert na.call_day == D(2025, 3, 2) and na.channel == "predictive" and na.is_tpc and not na.is_rpc
    assert by_status["CHAT READ"].call_day == D(2025, 3, 4) and by_status["CHAT READ"].channel == "chat"
    other = by_status["WHATEVER"]
    assert other.call_day is None and other.call_ts is None and other.status_category == "other"


def test_loan_without_calls_gets_zero_counts_and_null_collectors(spark):
    from lendlens.sources.schemas import SCHEMAS

    cohort = spark.createDataFrame([("L1", D(2025, 2, 5)), ("L2", D(2025, 2, 5))], "deal_reference string, first_due_date date")
    calls = spark.createDataFrame(
        [(D(2025, 2, 6), "2025-02-05", "10:00:00", "L1", 0, "PTP", None, "col1", "Main Phone", "RPC", "MANUAL", "v")],
        SCHEMAS["collection_calls"],
    )
    seg = {r.deal_reference: r for r in call_segment_features(cohort, cohort_calls(cohort, call_detail_clean(calls))).collect()}
    assert seg["L2"].pred_total_calls == 0 and seg["L2"].manual_total_calls == 0 and seg["L2"].manual_collectors is None
    # A call on the due date with a null remark is manual.
    assert seg["L1"].manual_total_calls == 1 and seg["L1"].manual_commitment_payment == 1 and seg["L1"].manual_collectors == 1
    notes = spark.createDataFrame(
        [("n1", "c", "DUE_REMINDER_D-1", "READ", "app://loan?dealRef=L1&x=1", TS(2025, 2, 4), None),
         ("n2", "c", "OVERDUE_D+1", "UNREAD", "app://loan?ref=l1", TS(2025, 2, 6), None),
         ("n3", "c", "OVERDUE_D+3", "UNREAD", None, TS(2025, 2, 8), None)],
        SCHEMAS["notifications"],
    )
    rem = {r.deal_reference: r for r in reminder_features(cohort, notes).collect()}
    assert rem["L1"].total_notif == 1 and rem["L1"].reminder_read == 1 and rem["L2"].total_notif == 0


def test_campaign_lookback_prefers_previous_month(spark):
    from lendlens.sources.schemas import SCHEMAS

    lists = spark.createDataFrame(
        [(D(2025, 2, 2), "c1", "WEEKLY", "Weekly", "99. Passed Underwriting Waterfall", "Yes", "LOW", 700, "5", "X"),
         (D(2025, 4, 2), "c1", "BAU", "BAU", "99. Passed Underwriting Waterfall", "Yes", "HIGH", 500, "2", "X")],
        SCHEMAS["eligibility_lists"],
    )
    snap = offers.offer_active_snapshot(_offers(spark, [_offer(D(2025, 3, 31), "o", "c1", TS(2025, 3, 2), TS(2025, 5, 2))]))
    row = offers.campaign_segmentation(snap, lists).collect()[0]
    # Listed in months -1 and +1 only: month -1 wins; the weekly list's score bin counts as null.
    assert row.campaign_segment == "Weekly" and row.lookback_offset == "-1"
    assert row.ews_calibrated_scores_bin == "2" and row.risk_group == "LOW"


def test_top_row_with_a_hot_key_matches_a_window(spark):
    from pyspark.sql import Window

    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise((F.col("id") % 40).cast("string")).alias("k"),
        (F.col("id") % 97).alias("score"), F.col("id"),
    )
    got = top_row(df, ["k"], [desc("score"), asc("id")])
    w = Window.partitionBy("k").orderBy(F.col("score").desc(), F.col("id"))
    want = df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
