"""Reports that must agree with each other or with a direct recount."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.plans import offers, portfolio, propensity, stages
from lendlens.sources.store import StageStore
from lendlens.sources.tables import LendingData


def test_score_cube_splits_the_takeup_cube(spark, sf001):
    split, whole = propensity.build_takeup_score_cube(spark, sf001), offers.build_takeup_rate_cube(spark, sf001)
    totals = [F.round(F.sum(c), 2) for c in ("total_limit", "total_limit_disbursed")]
    assert split.agg(*totals).first()[:] == whole.agg(*totals).first()[:]
    assert {r[0] for r in split.select("propensity_tier").distinct().collect()} == {"No Score", "Low", "Medium", "High"}


def test_cube_check_finds_a_wrong_and_a_repeated_row(spark, sf001):
    detail = stages.takeup_detail(spark, sf001)
    cube = offers.takeup_rate_cube(detail)
    offers.check_cube(cube, detail)
    one = cube.orderBy(*offers.CUBE_DIMS).limit(1)
    for wrong in (cube.union(one), cube.withColumn("total_customers", F.col("total_customers") + 1)):
        with pytest.raises(AssertionError, match="disagrees"):
            offers.check_cube(wrong, detail)


def test_failed_check_keeps_the_previous_table(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    store.replace("t", spark.range(1))

    def refuse(rows):
        raise AssertionError(rows.count())

    with pytest.raises(AssertionError, match="2"):
        store.replace("t", spark.range(2), check=refuse)
    assert store.read("t").count() == 1


def test_propensity_measures_equal_a_recount(spark, sf001):
    scored = propensity._scored(spark, sf001)
    rows = offers.complete_months(scored).withColumn("offer_month", F.date_format("key_date", "yyyy-MM")).toPandas()
    for found in propensity.propensity_measures(scored).collect():
        own = rows[(rows.offer_month == found.offer_month) & (rows.product_code == found.product_code)]
        high = own[own.scores_bin >= 7]
        assert (found.customers, found.high_customers) == (own.customer_id.nunique(), high.customer_id.nunique())
        assert found.scored_customers == own[own.scores_bin.notna()].customer_id.nunique()
        if len(high):
            assert found.high_take_up_pct == pytest.approx(100 * high[high.flag_disburse == 1].customer_id.nunique() / high.customer_id.nunique())
            assert found.mean_bin == pytest.approx(own.scores_bin.mean())


def test_campaign_loans_belong_to_converted_customers(spark, sf001):
    found = propensity.build_campaign_loan_quality(spark, sf001).collect()
    assert sum(r.loans for r in found) > 0
    assert all(r.bad_loans <= r.labelled_loans <= r.loans and r.taken_customers <= r.offered_customers for r in found)
    assert all((r.loans > 0) == (r.taken_customers > 0) for r in found)


def test_forecast_equals_matrix_powers(spark, sf001):
    vintage = LendingData(spark, sf001).vintage
    moved = portfolio.flow_rate_by_product(vintage).toPandas()
    found = portfolio.npl_forecast(vintage).toPandas()
    assert len(found) == found.deal_type.nunique() * 13 * 8
    for deal_type, own in found.groupby("deal_type"):
        flows, roll = moved[moved.deal_type == deal_type], np.eye(8)
        for bucket, rows in flows.groupby("from_bucket"):
            amounts = rows.assign(balance=rows.balance.astype(float)).groupby("to_state").balance.sum()
            if amounts.sum():
                roll[bucket] = [amounts.get(str(c), 0.0) / amounts.sum() for c in range(8)]
        table = own.pivot(index="months_ahead", columns="dpd_bucket", values="balance").to_numpy()
        for month in range(13):
            np.testing.assert_allclose(table[month], table[0] @ np.linalg.matrix_power(roll, month), rtol=1e-9, atol=1e-3)
        ratio = own[own.months_ahead == 12].npl_ratio_pct.iloc[0]
        assert ratio == pytest.approx(100 * table[12][4:].sum() / table[12].sum())
