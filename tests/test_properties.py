"""Queries whose output is not fixed exactly, checked by the properties their definitions promise."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F
from lendlens.plans import customers, offers, scores, stages
from lendlens.plans.common import newest_stated


def test_random_sample_is_a_repeatable_subset(spark, sf001):
    first = offers.build_random_sample(spark, sf001)
    rows = first.collect()
    snap = stages.snapshot(spark, sf001).select("business_date", "loan_offer_id", "customer_id", "product_code",
                                                "limit_offer", "source")
    assert len(rows) == 20 and len({(r.business_date, r.loan_offer_id) for r in rows}) == 20
    assert first.exceptAll(snap).count() == 0
    assert sorted(rows) == sorted(offers.build_random_sample(spark, sf001).collect())


def test_approximate_quartiles_are_within_one_percent_of_rank(spark, sf001, tmp_path):
    got = scores.build_score_quartiles_approx(spark, sf001).collect()
    unified = stages.unified_scores(spark, sf001).select("model_run", "period", "scores").toPandas()
    for r in got:
        values = sorted(unified[(unified.model_run == r.model_run) & (unified.period == r.period)].scores)
        n = len(values)
        assert r.n == n and r.min_score == values[0] and r.max_score == values[-1]
        assert r.q1 <= r.median <= r.q3
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_feature_profile_exact_parts_match_duckdb(spark, sf001):
    got = {(r.feature, r.scores_bin): r for r in scores.build_feature_profile_by_bin(spark, sf001).collect()}
    con = duckdb.connect()
    ref = con.execute(
        f"SELECT scores_bin, count(f_txn_cnt_1m), count(*) - count(f_txn_cnt_1m), avg(f_txn_cnt_1m), min(f_txn_cnt_1m), "
        f"max(f_txn_cnt_1m) FROM read_parquet('{sf001}/model_scores.parquet') GROUP BY scores_bin"
    ).fetchall()
    for b, n, nulls, mean, lo, hi in ref:
        r = got[("f_txn_cnt_1m", b)]
        assert (r.n, r.n_null) == (n, nulls) and abs(r.mean - mean) < 1e-9 and (r.min_value, r.max_value) == (lo, hi)
        assert r.min_value <= r.q1 <= r.median <= r.q3 <= r.max_value


def test_offer_limit_is_the_least_of_its_caps(spark, sf001):
    rows = offers.build_offer_limit(spark, sf001).where(F.col("offer_limit").isNotNull()).collect()
    assert rows
    for r in rows:
        raw = max(r.income * r.risk_multiplier, 0.0)
        assert abs(r.offer_limit - min(raw, r.product_cap, r.regulatory_cap)) < 1e-6


def test_customer_attributes_one_row_per_customer(spark, sf001):
    attrs = customers.build_customer_attributes(spark, sf001)
    assert attrs.count() == attrs.select("customer_id").distinct().count()
    assert attrs.where("age IS NOT NULL AND generation = 'Unknown'").count() == 0
    assert attrs.select("mobile_carrier").distinct().count() > 5


def test_carrier_comes_from_the_prefix_however_the_number_is_written(spark):
    # Numbers made up for this test.
    numbers = {"0812****1234": "Telkomsel", "62 857-0000": "Indosat", "+62819****1": "XL", "0800123": "Other", "0895": "Tri", " - ": None, "": None, None: None}
    rows = spark.createDataFrame([(n,) for n in numbers], "phone string").withColumn("carrier", customers.mobile_carrier(F.col("phone"))).collect()
    assert {r.phone: r.carrier for r in rows} == numbers


def test_newest_stated_value_skips_versions_without_one(spark):
    rows = [("a", 1, 5.0), ("a", 2, 7.0), ("a", 2, 7.0), ("a", 3, None), ("b", 1, None), (None, 1, 1.0)]
    profiles = spark.createDataFrame(rows, "customer_id string, updated_at long, income double")
    assert [tuple(r) for r in newest_stated(profiles, F.col("income"), "income").collect()] == [("a", 7.0)]
