"""Matching of contacted loans against a search of all pairs, and facts that must not look ahead."""

import datetime as dt
import random

import pytest

from lendlens.operators.matching import nearest_match
from lendlens.plans import contact_effect, stages


def _nearest(value, candidates, within):
    reachable = [(abs(value - v), name) for v, name in candidates if abs(value - v) <= within]
    return min(reachable)[1] if reachable else None


def test_nearest_match_equals_a_search_of_all_pairs(spark):
    random.seed(5)
    # Eighths are exact, so equal distances are real ties; half of the rows share one value.
    draw = lambda: 3.0 if random.random() < 0.5 else random.randrange(400) / 8
    rows = [(random.choice("ab"), f"r{k}", draw()) for k in range(400)] + [("a", "none", None), ("c", "alone", 1.0)]
    others = [(random.choice("ab"), f"c{k}", draw()) for k in range(60)] + [("a", None, 3.0), ("a", "no value", None)]
    frame = lambda data: spark.createDataFrame(data, "side string, name string, at double")
    found = nearest_match(frame(rows), frame(others), "side", "at", "name", 1.0).collect()
    assert len(found) == len(rows)
    for r in found:
        candidates = [(at, name) for side, name, at in others if side == r["side"] and name and at is not None]
        assert r["match"] == (None if r["at"] is None else _nearest(r["at"], candidates, 1.0)), r
    assert nearest_match(frame(rows), frame([]), "side", "at", "name", 1.0).where("match is not null").count() == 0
    assert nearest_match(frame([]), frame(others), "side", "at", "name", 1.0).count() == 0


def test_matches_and_effect_follow_from_the_propensities(spark, sf001):
    rows = contact_effect.build_matched_contact_effect(spark, sf001).collect()
    labelled = stages.collection_features(spark, sf001).where("flag_bad is not null").count()
    assert len(rows) == 2 * labelled > 0
    for treatment in ("calls", "reminders"):
        own = [r for r in rows if r["treatment"] == treatment]
        others = [(r["propensity"], r["deal_reference"]) for r in own if not r["treated"]]
        paid = {r["deal_reference"]: r["paid"] for r in own}
        pairs = []
        for r in own:
            assert 0 <= r["propensity"] <= 1
            match = _nearest(r["propensity"], others, contact_effect.REACH) if r["treated"] else None
            assert r["matched_reference"] == match
            if match:
                pairs.append(r["paid"] - paid[match])
        assert pairs and all(r["effect_pct"] == pytest.approx(100 * sum(pairs) / len(pairs)) for r in own)


def test_matching_makes_the_groups_more_alike(spark):
    # Treated loans have high limits; untreated loans cover all limits.
    facts = lambda x: (float(x), *[1.0] * 6)
    rows = [("calls", f"t{k}", 1, 1, k / 100, *facts(k)) for k in range(50, 100)] + [("calls", f"u{k}", 0, 0, k / 100, *facts(k)) for k in range(100)]
    loans = spark.createDataFrame(rows, "treatment string, deal_reference string, treated long, paid long, propensity double, " + ", ".join(f"{f} double" for f in contact_effect.FACTS))
    matched = contact_effect.matched_effect(loans.drop(*contact_effect.FACTS))
    report = {r["fact"]: r for r in contact_effect.likeness(loans, matched).collect()}
    assert report["log_limit"]["gap_before"] > 1 and report["log_limit"]["gap_after"] == pytest.approx(0)
    assert report["partner"]["gap_before"] is None
    assert {r["effect_pct"] for r in matched.collect()} == {100.0}


def test_facts_stop_at_the_start_of_the_loan(spark):
    day = dt.date
    cohort = spark.createDataFrame([("d1", "l1", day(2025, 3, 10), day(2025, 4, 5), 100.0), ("d2", "l9", day(2025, 3, 10), day(2025, 4, 5), None)],
                                   "deal_reference string, lfs_customer_id string, start_date date, first_due_date date, plafond double")
    customers = spark.createDataFrame(
        [(day(2025, 2, 28), "l1", "p", "LENDING_CORE", day(2025, 1, 1), 0.0), (day(2025, 3, 31), "l1", "p", "LENDING_CORE", day(2025, 1, 1), 900.0), (day(2025, 3, 31), "w1", "p", "PARTNER_WALLET", day(2025, 3, 20), 5.0)],
        "business_date date, customer_id string, id_number string, customer_source string, customer_start_date date, total_balance double")
    lists = spark.createDataFrame([("l1", day(2025, 1, 5), 0.1), ("l1", day(2025, 3, 10), 0.2), ("l1", day(2025, 3, 11), 0.9)], "customer_id string, business_date date, ews_calibrated_score double")
    found = {r["deal_reference"]: r for r in contact_effect.facts_at_start(cohort, customers, lists).collect()}
    assert (found["d1"]["log_balance"], found["d1"]["partner"], found["d1"]["risk_score"], found["d1"]["months_known"]) == (0.0, 0.0, 0.2, 2.0)
    assert found["d2"]["log_balance"] is None and found["d2"]["risk_score"] is None


@pytest.mark.parametrize("treated,expected", [(1, 1.0), (0, 0.0)])
def test_one_sided_treatment_has_a_certain_propensity(spark, treated, expected):
    loans = spark.createDataFrame([("calls", "a", treated, 1)], "treatment string, deal_reference string, treated long, paid long")
    scored = contact_effect.with_propensity(loans)
    assert scored.first()["propensity"] == expected
    assert contact_effect.matched_effect(scored).first()["effect_pct"] is None
