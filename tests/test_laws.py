"""Laws the jobs promise: merges equal one run, enrichments keep rows, shares sum to 100, streams equal batch."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from lendlens.plans import collections, journeys, offers, scores
from lendlens.sources.store import StageStore
from lendlens.sources.tables import LendingData
from lendlens.streaming.balances import account_day_balances, current_balance_batch, customer_balances, merge_account_state


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_offer_upsert_in_two_batches_equals_one_run(spark, sf001):
    d = LendingData(spark, sf001)
    store = StageStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    cut = dt.date(2025, 6, 30)
    journeys.offer_current_upsert(spark, d.offers, "split_run", store, up_to=cut)
    two = journeys.offer_current_upsert(spark, d.offers, "split_run", store)
    again = journeys.offer_current_upsert(spark, d.offers, "split_run", store)
    one = journeys.offer_current(d.offers)
    assert _same(two, one) and _same(again, one)
    assert one.groupBy("loan_offer_id").count().where("count > 1").count() == 0


def test_enrichments_keep_the_snapshot_rows(spark, odd):
    d = LendingData(spark, odd)
    snap = offers.offer_active_snapshot(d.offers)
    n = snap.count()
    assert offers.offer_demographics(snap, d.customers).count() == n
    campaigns = offers.campaign_segmentation(snap, d.lists)
    assert campaigns.count() == n
    labelled = offers.takeup_same_month(campaigns, offers.facility_originations(d.vintage), d.customers)
    assert labelled.count() == n
    assert scores.score_attach(snap, scores.score_unify(d.scores)).count() == n
    assert labelled.select("business_date", "loan_offer_id").distinct().count() == n


def test_new_plus_carry_over_covers_every_row(spark, sf001):
    snap = offers.offer_active_snapshot(LendingData(spark, sf001).offers)
    counts = {r.source: r["count"] for r in snap.groupBy("source").count().collect()}
    assert set(counts) <= {"new", "carry over"} and sum(counts.values()) == snap.count()


def test_score_shares_sum_to_100(spark, sf001):
    dist = scores.score_distribution(scores.score_unify(LendingData(spark, sf001).scores))
    sums = dist.groupBy("model_run", "period").agg(F.sum("share_pct").alias("s")).collect()
    assert sums and all(abs(r.s - 100) < 1e-9 for r in sums)


def test_score_unify_keeps_plus_drops_equal_distinct_input(spark, odd):
    raw = LendingData(spark, odd).scores
    drops = scores.score_unify_drops(raw).agg(F.sum("rows")).first()[0]
    assert drops == raw.distinct().count()
    kept = scores.score_unify_drops(raw).where("outcome = 'kept'").agg(F.sum("rows")).first()[0]
    assert kept == scores.score_unify(raw).count()


def test_predictive_plus_manual_is_every_call(spark, sf001):
    d = LendingData(spark, sf001)
    cohort = collections.collection_cohort(d.vintage, d.customers, d.lists)
    clean = collections.call_detail_clean(d.calls)
    calls = collections.cohort_calls(cohort, clean)
    seg = collections.call_segment_features(cohort, calls)
    timing = collections.call_timing_features(cohort, calls)
    both = seg.join(timing, "deal_reference")
    total = F.col("pred_total_calls") + F.col("manual_total_calls")
    sides = F.col("commitment_before_due") + F.col("commitment_after_due")
    assert both.where(F.col("pred_commitment_payment") + F.col("manual_commitment_payment") != sides).count() == 0
    assert both.where(total < 0).count() == 0
    feats = collections.collection_feature_table(cohort, d.vintage, clean, d.notifications)
    assert feats.count() == cohort.count() == feats.select("deal_reference").distinct().count()


def test_balance_state_merged_day_by_day_equals_batch(spark, sf001):
    balances = LendingData(spark, sf001).balances
    days = sorted(r.full_date for r in balances.select("full_date").distinct().collect())
    state = None
    for i, day in enumerate(days):
        state = merge_account_state(state, account_day_balances(balances.where(F.col("full_date") == day)))
        if i % 7 == 6:
            state = state.checkpoint()
    assert _same(customer_balances(state), current_balance_batch(balances))


def test_dashboard_refresh_returns_the_cube_and_repeats(spark, odd):
    refreshed = offers.build_takeup_dashboard_refresh(spark, odd)
    assert _same(refreshed, offers.build_takeup_rate_cube(spark, odd))
    assert _same(offers.build_takeup_dashboard_refresh(spark, odd), refreshed)
