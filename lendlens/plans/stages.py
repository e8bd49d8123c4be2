"""Shared stages: intermediate tables that many jobs read, written once per input version.

The offer snapshot feeds some twenty reports, the unified score table another
twenty, the collection feature table a dozen.  Each is stored in the stage
store under a fingerprint of its input files (size and modification time),
the data folder and its parameters; a job over the same inputs reads the
stored rows, a job over changed inputs rebuilds them.  Reading a stored stage
also cuts the lineage, so a lost executor recomputes from the stage, not from
the raw tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ..sources.store import StageStore, input_fingerprint
from ..sources.tables import LendingData


def folder_table(root: str, name: str) -> str:
    """The name of a stored table that belongs to one data folder, so that jobs on two folders never replace each other's tables."""
    return f"{name}_{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:10]}"


def shared_stage(spark: SparkSession, root: str, name: str, tables: Sequence[str],
                 build: Callable[[], DataFrame], **params) -> DataFrame:
    """Stored stage ``name`` for the tables of ``root``: reused when its inputs are unchanged."""
    root = root.rstrip("/")
    paths = [f"{root}/{t}.parquet" for t in tables]
    fp = input_fingerprint(spark, paths, {"root": root, "stage": name, **params})
    return StageStore(spark).stage(folder_table(root, name), build, fp)


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    from .offers import offer_active_snapshot

    return shared_stage(spark, root, "offer_snapshot", ["loan_offers"],
                        lambda: offer_active_snapshot(LendingData(spark, root).offers))


def takeup_detail(spark: SparkSession, root: str) -> DataFrame:
    from .offers import takeup_detail as detail

    d = LendingData(spark, root)
    return shared_stage(
        spark, root, "takeup_detail", ["loan_offers", "eligibility_lists", "loan_vintage", "bank_customers"],
        lambda: detail(d.offers, d.lists, d.vintage, d.customers, snapshot=snapshot(spark, root)),
    )


def unified_scores(spark: SparkSession, root: str) -> DataFrame:
    from .scores import score_unify

    return shared_stage(spark, root, "unified_scores", ["model_scores"],
                        lambda: score_unify(LendingData(spark, root).scores))


def collection_cohort(spark: SparkSession, root: str) -> DataFrame:
    from .collections import collection_cohort as cohort

    d = LendingData(spark, root)
    return shared_stage(spark, root, "collection_cohort", ["loan_vintage", "bank_customers", "eligibility_lists"],
                        lambda: cohort(d.vintage, d.customers, d.lists))


def clean_calls(spark: SparkSession, root: str) -> DataFrame:
    """The vendors' call log, deduplicated and cleaned once for all call reports."""
    from .collections import call_detail_clean

    return shared_stage(spark, root, "clean_calls", ["collection_calls"], lambda: call_detail_clean(LendingData(spark, root).calls))


def collection_features(spark: SparkSession, root: str) -> DataFrame:
    from .collections import collection_feature_table

    d = LendingData(spark, root)
    return shared_stage(
        spark, root, "collection_features",
        ["loan_vintage", "bank_customers", "eligibility_lists", "collection_calls", "notifications"],
        lambda: collection_feature_table(collection_cohort(spark, root), d.vintage, clean_calls(spark, root), d.notifications),
    )


def call_detail(spark: SparkSession, root: str) -> DataFrame:
    from .collections import call_detail as detail

    d = LendingData(spark, root)
    return shared_stage(spark, root, "call_detail", ["loan_vintage", "collection_calls"],
                        lambda: detail(d.vintage, clean_calls(spark, root)))


def current_offers(spark: SparkSession, root: str) -> DataFrame:
    from .journeys import offer_current

    return shared_stage(spark, root, "current_offers", ["loan_offers"],
                        lambda: offer_current(LendingData(spark, root).offers))


def normalized_messages(spark: SparkSession, root: str) -> DataFrame:
    from .journeys import notification_normalize

    return shared_stage(spark, root, "normalized_messages", ["campaign_messages"],
                        lambda: notification_normalize(LendingData(spark, root).messages))


def journey_events(spark: SparkSession, root: str) -> DataFrame:
    from .journeys import journey_stage_events

    return shared_stage(spark, root, "journey_events", ["loan_offers", "app_events"],
                        lambda: journey_stage_events(current_offers(spark, root), LendingData(spark, root).events))
