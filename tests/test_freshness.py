"""Stored stages follow their inputs; ranks, decimals and column pruning hold on rows made up for the tests."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendlens.functions.numbers import money_sum
from lendlens.operators.relational import asc, global_row_number
from lendlens.plans import journeys, offers, portfolio, scores
from lendlens.sources.store import StageStore, input_fingerprint
from lendlens.sources.tables import LendingData


def test_fingerprint_sees_a_rewritten_nested_file(spark, tmp_path):
    nested = tmp_path / "t.parquet" / "day=1"
    nested.mkdir(parents=True)
    (nested / "part").write_text("old")
    before = input_fingerprint(spark, [str(tmp_path / "t.parquet")], {})
    assert before == input_fingerprint(spark, [str(tmp_path / "t.parquet")], {})
    (nested / "part").write_text("new")
    os.utime(nested / "part", (1, 1))
    assert before != input_fingerprint(spark, [str(tmp_path / "t.parquet")], {})


def test_pointer_is_replaced_and_never_read_empty(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    for n in (1, 2):
        store.replace("t", spark.range(n))
    assert store.read("t").count() == 2
    (tmp_path / "t" / "_CURRENT").write_text("")
    (tmp_path / "t" / "._CURRENT.crc").unlink(missing_ok=True)
    with pytest.raises(ValueError, match="empty"):
        store.exists("t")


def test_late_offer_is_merged(spark, sf0001, tmp_path):
    rows = LendingData(spark, sf0001).offers
    days = sorted(r[0] for r in rows.select("business_date").distinct().collect())
    late = rows.where((F.col("business_date") == days[2]) & ~F.col("is_deleted")).select("loan_offer_id").first()[0]
    store = StageStore(spark, str(tmp_path))
    journeys.offer_current_upsert(spark, rows.where(F.col("loan_offer_id") != late), "late", store)
    merged = journeys.offer_current_upsert(spark, rows, "late", store)
    full = journeys.offer_current_upsert(spark, rows, "full", store)
    assert sorted(merged.collect()) == sorted(full.collect())


def test_every_rank_occurs_once(spark):
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("v"), "id", F.lit("x").alias("other"))
    ranked = global_row_number(rows, [asc("v"), asc("id")], partitions=16)
    assert ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (1_000_000, 1, 1_000_000)


def test_nine_decimals_are_kept(spark):
    row = spark.createDataFrame([(Decimal("1.000000001"), Decimal("2.000000002"))], "a decimal(38,9), b decimal(38,9)")
    total = row.select(money_sum("a", "b").alias("s"))
    assert total.dtypes == [("s", "decimal(38,9)")]
    assert total.first()[0] == Decimal("3.000000003")


@pytest.mark.parametrize("job", [portfolio.npl_ratio, offers.facility_originations])
def test_vintage_jobs_read_only_their_columns(spark, sf0001, job):
    plan = job(LendingData(spark, sf0001).vintage)._jdf.queryExecution().executedPlan().toString()
    assert "ckpn_drawn" not in plan and "close_reason" not in plan


def test_each_run_gets_all_checks(spark):
    rows = [(f"C{k}|A{k}|2025-01", k % 2, "train", k / 100, k % 10, "run") for k in range(100)]
    table = spark.createDataFrame(rows, "primary_key string, flag_takeup long, split_tagging string, scores double, scores_bin long, model_run string")
    found = scores.score_table_validation(table).collect()
    assert sorted(r["check"] for r in found) == sorted(scores.SCORE_CHECKS)
    assert {r["value"] for r in found if r["check"] == "unique_key"} == {0}
