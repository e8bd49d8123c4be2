"""Campaign lift and time to take-up against plain loops over the rows."""

import datetime as dt
import math
from collections import defaultdict
from statistics import NormalDist

import pytest

from lendlens.plans import conversion, stages
from lendlens.plans.offers import complete_months
from lendlens.sources.tables import LendingData


def test_lift_equals_a_plain_loop(spark, large):
    rows = [(r["source"], r["campaign_segment"], r["campaign_category"], r["key_date"].strftime("%Y-%m"), r["customer_id"], r["flag_disburse"]) for r in complete_months(stages.takeup_detail(spark, large)).collect()]
    found = {(r["source"], r["campaign_segment"], r["campaign_category"]): r for r in conversion.build_campaign_test_lift(spark, large).collect()}
    assert set(found) == {r[:3] for r in rows if r[1] in ("CT", "Weekly")} and found
    for campaign, got in found.items():
        own = [r for r in rows if r[:3] == campaign]
        months, test = {r[3] for r in own}, {r[4] for r in own}
        control = [r for r in rows if r[0] == campaign[0] and r[1] == "BAU" and r[3] in months and r[4] not in test]
        n, m = len(test), len({r[4] for r in control})
        a, b = len({r[4] for r in own if r[5] == 1}), len({r[4] for r in control if r[5] == 1})
        assert (got["test_customers"], got["test_converted"], got["control_customers"], got["control_converted"]) == (n, a, m, b)
        assert got["lift_pct"] == (pytest.approx(100 * (a / n - b / m) / (b / m), abs=1e-6) if m and b else None)
        pooled = (a + b) / (n + m)
        if m and 0 < pooled < 1:
            z = (a / n - b / m) / math.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
            assert got["p_value"] == pytest.approx(2 * (1 - NormalDist().cdf(abs(z))), abs=1e-6)
        else:
            assert got["p_value"] is None and not got["proven"]


def test_time_to_takeup_treats_open_offers_fairly(spark):
    day = lambda n: n if n is None else dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    # product, created, agreed, expires; the report's day is day 20
    rows = [("a", 0, 3, 9), ("a", 0, None, 5), ("a", 0, 5, 9), ("a", 0, None, 30), ("a", 16, None, 40), ("a", 10, 25, 30), ("a", 25, 26, 30), ("b", 0, 2, 9), ("b", 0, None, 2), ("b", 0, None, 4), ("b", 3, 2, 9), (None, 0, None, None)]
    offers = spark.createDataFrame([(p, day(c), day(a), day(e)) for p, c, a, e in rows], "product_code string, created_at timestamp, agreement_agreed_at timestamp, expires_at timestamp")
    as_of = dt.date(2025, 1, 21)
    got = defaultdict(list)
    for r in conversion.time_to_takeup(offers, as_of).orderBy("day").collect():
        got[r["product_code"]].append(tuple(r)[1:])
    first = 100 / 6
    assert got["a"] == [(3, 6, 1, 0, pytest.approx(first)), (5, 4, 1, 1, pytest.approx(first + 100 * 5 / 6 / 4))]
    # Without open offers the share is simply what was taken so far.
    assert got["b"] == [(0, 4, 1, 0, pytest.approx(25)), (2, 3, 1, 1, pytest.approx(50)), (4, 1, 0, 1, pytest.approx(50))]
    assert None not in got
    assert conversion.time_to_takeup(offers.limit(0)).count() == 0


def test_takeup_by_stress_equals_a_plain_loop(spark, sf001):
    data = LendingData(spark, sf001)
    balances = {(r["customer_id"], r["business_date"]): r["total_balance"] for r in data.customers.select("customer_id", "business_date", "total_balance").collect()}
    groups = defaultdict(set)
    for r in complete_months(stages.takeup_detail(spark, sf001)).collect():
        balance = balances.get((r["customer_id"], r["key_date"].replace(day=1) - dt.timedelta(days=1)))
        edges = [(100_000, "very low"), (1_000_000, "low"), (5_000_000, "medium"), (10_000_000, "high"), (math.inf, "very high")]
        segment = "unknown" if balance is None else next(name for edge, name in edges if balance < edge)
        groups[r["source"], segment].add((r["customer_id"], r["flag_disburse"]))
    found = {(r["source"], r["balance_segment"]): tuple(r)[2:] for r in conversion.build_takeup_by_financial_stress(spark, sf001).collect()}
    assert len({segment for _, segment in groups}) > 2
    expected = {key: (len({c for c, _ in rows}), len({c for c, taken in rows if taken == 1})) for key, rows in groups.items()}
    assert found == {key: (n, taken, pytest.approx(100 * taken / n)) for key, (n, taken) in expected.items()}
