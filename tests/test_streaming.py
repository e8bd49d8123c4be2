"""The streams: a new day changes only the parts it touches, and a stop loses and repeats nothing."""

import os

import pytest
from pyspark.sql import functions as F

from lendlens.plans.collections import call_detail_clean
from lendlens.sources.tables import LendingData
from lendlens.streaming import activity, balances


def land(rows, folder, day, order, column="business_date"):
    """Write one day's rows as a file that the stream reads after the earlier ones."""
    path = f"{folder}/report-{order}"
    rows.where(F.col(column) == F.lit(day)).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(f"{path}/{name}", (1_700_000_000 + order, 1_700_000_000 + order))


@pytest.fixture
def reports(spark, sf0001):
    calls = LendingData(spark, sf0001).calls
    days = [r[0] for r in calls.select("business_date").distinct().orderBy("business_date").tail(6)]
    return calls.where(F.col("business_date").isin(days)), days


def expected(calls):
    return activity.call_monitor(call_detail_clean(calls).where("call_day is not null and deal_reference is not null"))


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


@pytest.mark.parametrize("merge_after", [2, 50])
def test_a_backlog_is_merged_together(spark, tmp_path, reports, monkeypatch, merge_after):
    calls, days = reports
    monkeypatch.setattr(activity, "MERGE_AFTER", merge_after)
    for k, day in enumerate(days[:3]):
        land(calls, f"{tmp_path}/in", day, k)
    found = activity.run_call_monitor(spark, f"{tmp_path}/in/*", f"{tmp_path}/tables", f"{tmp_path}/checkpoint", state_partitions=2)
    assert same(found, expected(calls.where(F.col("business_date").isin(days[:3]))))
    merges = [name for name in os.listdir(f"{tmp_path}/tables") if os.path.isdir(f"{tmp_path}/tables/{name}/monitor")]
    assert len(merges) == (2 if merge_after == 2 else 1)
