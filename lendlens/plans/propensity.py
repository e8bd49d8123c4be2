"""Take-up seen by propensity score, and the quality of the loans that campaigns led to.

All reports start from the stored take-up detail (one row per snapshot offer), so they agree
with the take-up cube.  Distinct customers are counted at customer grain first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_label
from ..functions.numbers import count_if, pct, safe_ratio
from ..sources.store import StageStore
from ..sources.tables import LendingData
from . import stages
from .collections import first_payment_label
from .common import person_links
from .offers import CUBE_DIMS, MEASURE_COLUMNS, check_cube, complete_months, takeup_measures
from .scores import score_attach

SCORE_CUBE_DIMS = [*CUBE_DIMS, "propensity_tier", "scores_bin"]
CAMPAIGN_DIMS = ["campaign_segment", "campaign_category"]
# Lowest score bin of the high propensity tier.
HIGH_BIN = 7


def takeup_score_cube(scored: DataFrame) -> DataFrame:
    """The take-up cube split further by propensity tier and score bin; offers without a score stay."""
    return takeup_measures(complete_months(scored), SCORE_CUBE_DIMS).select(*SCORE_CUBE_DIMS, *MEASURE_COLUMNS)


def propensity_measures(scored: DataFrame, risky_share: float = 30.0) -> DataFrame:
    """Per offer month and product: high-propensity share, mean bin, take-up of the high tier, adverse selection."""
    high = F.col("scores_bin") >= HIGH_BIN
    dims = ["offer_month", "product_code"]
    per_customer = complete_months(scored).withColumn("offer_month", month_label("key_date")).groupBy(*dims, "customer_id").agg(
        F.count("scores_bin").alias("_scored"), F.sum("scores_bin").alias("_bins"), count_if(high).alias("_high"),
        count_if(high & (F.col("flag_disburse") == 1)).alias("_taken"), count_if(high & (F.col("risk_bracket") == "H")).alias("_risky"),
    )
    agg = per_customer.groupBy(*dims).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"), count_if(F.col("_scored") > 0).alias("scored_customers"),
        count_if(F.col("_high") > 0).alias("high_customers"), count_if(F.col("_taken") > 0).alias("_takers"),
        count_if(F.col("_risky") > 0).alias("_risky"), F.sum("_bins").alias("_bins"), F.sum("_scored").alias("_rows"),
    )
    return agg.select(
        *dims, "customers", "scored_customers", "high_customers", pct("high_customers", "customers").alias("high_share_pct"),
        safe_ratio("_bins", "_rows").alias("mean_bin"), pct("_takers", "high_customers").alias("high_take_up_pct"),
        pct("_risky", "high_customers").alias("high_risk_pct"),
        F.coalesce(pct("_risky", "high_customers") > risky_share, F.lit(False)).alias("adverse_selection"),
    )


def campaign_loan_quality(detail: DataFrame, vintage: DataFrame, customers: DataFrame) -> DataFrame:
    """Per campaign: customers offered and converted, the loans they took, and first-payment defaults among them.

    A converted offer leads to the loans of the same person whose facility started on the offer's conversion day.
    """
    rows = complete_months(detail)
    per_customer = rows.groupBy(*CAMPAIGN_DIMS, "customer_id").agg(F.max("flag_disburse").alias("_taken"))
    reach = per_customer.groupBy(*CAMPAIGN_DIMS).agg(
        F.count(F.lit(1)).cast("bigint").alias("offered_customers"), count_if(F.col("_taken") == 1).alias("taken_customers"))
    links = person_links(customers)
    loans = (
        vintage.select("deal_reference", "facility_start_date", F.col("lfs_customer_id").alias("customer_id")).distinct()
        .join(links, ["customer_id"]).select("id_number", "facility_start_date", "deal_reference").distinct()
    )
    led_to = (
        rows.where(F.col("flag_disburse") == 1).select(*CAMPAIGN_DIMS, "customer_id", "facility_start_date").distinct()
        .join(links, ["customer_id"]).join(loans, ["id_number", "facility_start_date"]).select(*CAMPAIGN_DIMS, "deal_reference").distinct()
    )
    quality = led_to.join(first_payment_label(vintage), ["deal_reference"], "left").groupBy(*CAMPAIGN_DIMS).agg(
        F.count(F.lit(1)).alias("loans"), F.count("flag_bad").alias("labelled_loans"), count_if(F.col("flag_bad") == 1).alias("bad_loans"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("loans", "labelled_loans", "bad_loans")]
    return reach.join(quality, CAMPAIGN_DIMS, "left").select(
        *CAMPAIGN_DIMS, "offered_customers", "taken_customers", *counts, pct("bad_loans", "labelled_loans").alias("bad_rate_pct"))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return score_attach(stages.takeup_detail(spark, root), stages.unified_scores(spark, root))


def build_takeup_score_cube(spark: SparkSession, root: str) -> DataFrame:
    """Check the new mart against its detail rows, then publish it; the previous one is backed up."""
    store, scored = StageStore(spark), _scored(spark, root)
    store.backup("takeup_score_cube")
    return store.replace("takeup_score_cube", takeup_score_cube(scored), check=lambda cube: check_cube(cube, scored, SCORE_CUBE_DIMS))


def build_propensity_measures(spark: SparkSession, root: str) -> DataFrame:
    return propensity_measures(_scored(spark, root))


def build_campaign_loan_quality(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return campaign_loan_quality(stages.takeup_detail(spark, root), d.vintage, d.customers)
