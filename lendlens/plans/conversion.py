"""Which test campaigns beat the standard offers, how fast offers convert, and whether they reach customers short of money."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import day_diff, lit_date, month_label, utc_date
from ..functions.numbers import band, count_if, pct
from ..sources.tables import LendingData
from . import stages
from .common import AS_OF
from .offers import complete_months

CAMPAIGN = ["source", "campaign_segment", "campaign_category"]
TEST_SEGMENTS = ["CT", "Weekly"]
STANDARD_SEGMENT = "BAU"
# Lower edges of the balance segments after the first, in rupiah.
BALANCE_EDGES = [100_000, 1_000_000, 5_000_000, 10_000_000]
BALANCE_SEGMENTS = ["very low", "low", "medium", "high", "very high"]


@F.pandas_udf(T.DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Chance of a standard normal value at least as far from 0 as ``z``."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2)), na_action="ignore").astype(float)


def campaign_test_lift(detail: DataFrame, least_lift: float = 50.0, level: float = 0.05) -> DataFrame:
    """Conversion of each test campaign's customers against standard offers of the same source and months.

    A customer of the campaign never counts as its control.  A campaign is proven when its lift exceeds ``least_lift`` percent and a two-sided test of equal shares gives less than ``level``.
    """
    rows = complete_months(detail).groupBy(*CAMPAIGN, month_label("key_date").alias("month"), "customer_id").agg(F.max("flag_disburse").alias("taken"))
    tested = rows.where(F.col("campaign_segment").isin(TEST_SEGMENTS))
    standard = rows.where(F.col("campaign_segment") == STANDARD_SEGMENT).select("source", "month", "customer_id", "taken")
    control = tested.select(*CAMPAIGN, "month").distinct().join(standard, ["source", "month"])
    sides = tested.select(*CAMPAIGN, "customer_id", F.lit(True).alias("tested"), "taken").unionByName(control.select(*CAMPAIGN, "customer_id", F.lit(False).alias("tested"), "taken"))
    customers = sides.groupBy(*CAMPAIGN, "customer_id").agg(
        F.max("tested").alias("tested"), F.max(F.when(F.col("tested"), F.col("taken"))).alias("_test"), F.max(F.when(~F.col("tested"), F.col("taken"))).alias("_control"))
    counts = customers.groupBy(*CAMPAIGN).agg(
        count_if(F.col("tested")).alias("test_customers"), count_if(F.col("tested") & (F.col("_test") == 1)).alias("test_converted"),
        count_if(~F.col("tested")).alias("control_customers"), count_if(~F.col("tested") & (F.col("_control") == 1)).alias("control_converted"))

    test, control_ = (F.try_divide(F.col(f"{side}_converted"), F.col(f"{side}_customers")) for side in ("test", "control"))
    pooled = F.try_divide(F.col("test_converted") + F.col("control_converted"), F.col("test_customers") + F.col("control_customers"))
    spread = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), F.col("test_customers")) + F.try_divide(F.lit(1), F.col("control_customers"))))
    return counts.withColumns({
        "test_rate_pct": 100 * test, "control_rate_pct": 100 * control_, "lift_pct": 100 * F.try_divide(test - control_, control_),
        "p_value": F.round(two_sided_p(F.try_divide(test - control_, spread)), 6),
    }).withColumn("proven", F.coalesce((F.col("lift_pct") > least_lift) & (F.col("p_value") < level), F.lit(False)))


def time_to_takeup(current: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per product and day after creation: offers still there, taken and expired, and the estimated share taken by then.

    Offers that are still open count for as long as they have been seen, so recent offers do not lower the share.
    """
    happened = lambda column: F.when(utc_date(column) <= lit_date(as_of), utc_date(column))
    taken, expired, created = happened("agreement_agreed_at"), happened("expires_at"), utc_date("created_at")
    ends = current.where(created <= lit_date(as_of)).select(
        "product_code", F.greatest(F.lit(0), day_diff(F.coalesce(taken, expired, lit_date(as_of)), created)).cast("bigint").alias("day"),
        taken.isNotNull().alias("_taken"), (taken.isNull() & expired.isNotNull()).alias("_expired"))
    days = ends.groupBy("product_code", "day").agg(F.count("*").alias("_n"), count_if(F.col("_taken")).alias("taken"), count_if(F.col("_expired")).alias("expired"))
    later = Window.partitionBy("product_code").orderBy(F.desc("day"))
    so_far = Window.partitionBy("product_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    ended = days.withColumn("at_risk", F.sum("_n").over(later).cast("bigint")).where("taken + expired > 0")
    ended = ended.withColumn("_open", F.coalesce(F.product(1 - (F.col("taken") + F.col("expired")) / F.col("at_risk")).over(before), F.lit(1.0)))
    share = 100 * F.sum(F.col("_open") * F.col("taken") / F.col("at_risk")).over(so_far)
    return ended.select("product_code", "day", "at_risk", "taken", "expired", share.alias("taken_share_pct"))


def takeup_by_financial_stress(detail: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers offered and converted per offer source and segment of the balance at the last month-end before the offer.

    The balance is taken before the offer, so that a paid-out loan cannot lift it.  A customer counts once in each segment they were in.
    """
    balances = customers.groupBy("customer_id", F.col("business_date").alias("_day")).agg(F.max("total_balance").alias("_balance"))
    offers = complete_months(detail).select("source", "customer_id", "flag_disburse", F.last_day(F.add_months("key_date", -1)).alias("_day"))
    segment = band("_balance", BALANCE_EDGES, BALANCE_SEGMENTS, right_closed=False, null_label="unknown")
    per_customer = offers.join(balances, ["customer_id", "_day"], "left").groupBy("source", segment.alias("balance_segment"), "customer_id").agg(F.max("flag_disburse").alias("_taken"))
    return per_customer.groupBy("source", "balance_segment").agg(
        F.count("customer_id").alias("customers"), count_if(F.col("_taken") == 1).alias("customers_disbursed"),
    ).withColumn("take_up_rate_pct", pct("customers_disbursed", "customers"))


def build_campaign_test_lift(spark: SparkSession, root: str) -> DataFrame:
    return campaign_test_lift(stages.takeup_detail(spark, root))


def build_time_to_takeup(spark: SparkSession, root: str) -> DataFrame:
    return time_to_takeup(stages.current_offers(spark, root))


def build_takeup_by_financial_stress(spark: SparkSession, root: str) -> DataFrame:
    return takeup_by_financial_stress(stages.takeup_detail(spark, root), LendingData(spark, root).customers)
