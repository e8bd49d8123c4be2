"""Loan offers and take-up: the monthly offer snapshot, its enrichments, and the take-up marts.

The take-up question is "what share of each month's offered customers (and
offered limit) turned into a facility?".  The flow is

    raw offer versions -> active snapshot (one offer per customer and month-end)
      -> demographics, campaign segment, propensity score (one-to-one enrichments)
      -> conversion flag from facility originations of the same person
      -> take-up cube and monthly summary.

Each enrichment keeps the snapshot's row count: joins go to frames that are
unique on the join key, and conversions are reduced to one row per offer
before they meet the snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import (
    is_month_end,
    lit_date,
    month_diff,
    month_end,
    month_label,
    month_start,
    shift_months,
    utc_date,
    year_diff,
)
from ..functions.numbers import band, count_if, parse_amount, pct, positive_or_null
from ..operators.relational import asc, desc, first_non_null_by, top_row, top_ties
from ..sources.store import StageStore
from ..sources.tables import LendingData
from . import stages
from .common import AS_OF, REPORT_START, current_vintage, newest_stated, person_links, write_stage

SNAPSHOT_COLUMNS = [
    "business_date",
    "loan_offer_id",
    "customer_id",
    "product_code",
    "risk_bracket",
    "created_at",
    "updated_at",
    "expires_at",
    "agreement_agreed_at",
    "limit_offer",
    "key_date",
    "source",
]

# Age tiers of offered customers: label and inclusive upper age.
AGE_TIER_EDGES = [20, 25, 30, 35, 40, 45, 50]
AGE_TIER_LABELS = ["<21", "21-25", "26-30", "31-35", "36-40", "41-45", "46-50", ">50"]

# Offer limit tier edges in rupiah: 5M opens '5-10M'; exactly 10M and 20M close their tiers.
LIMIT_TIER_EDGES = [5_000_000, 10_000_000, 20_000_000]
LIMIT_TIER_LABELS = ["<5M", "5-10M", "10-20M", ">20M"]

PASSED_STEP = "99. Passed Underwriting Waterfall"
# Campaign lists in priority order: list name, segment label, rank.
CAMPAIGN_LISTS = [("BAU", "BAU", 1), ("CREDIT_TEST", "CT", 2), ("WEEKLY", "Weekly", 3)]
# Month offsets searched for a campaign, in order of preference.
LOOKBACK_OFFSETS = [0, -1, 1, -2]
# Segment (and category) of offers found on no list, by product.
FALLBACK_PAYLATER = "Open Market"
FALLBACK_OTHER = "Employee and Partner Payroll"

CUBE_DIMS = [
    "offer_month",
    "source",
    "campaign_segment",
    "campaign_category",
    "product_code",
    "risk_bracket",
    "limit_tier",
]


# ---------------------------------------------------------------- snapshot


def snapshot_filters(offers: DataFrame, as_of: dt.date = AS_OF, start: dt.date = REPORT_START) -> dict[str, Column]:
    """The snapshot's row filters in order, each a boolean Column (null counts as failing)."""
    bd = F.col("business_date")
    as_of_c = lit_date(as_of)
    return {
        "date": bd.between(lit_date(start), as_of_c) & (is_month_end(bd) | (bd == as_of_c)),
        "enabled": F.col("offer_status") == F.lit("ENABLED"),
        "customer": F.col("customer_id").isNotNull(),
        "expiry": month_end(utc_date("expires_at")) >= month_end(bd),
        "agreement": F.col("agreement_agreed_at").isNull() | (month_end(utc_date("agreement_agreed_at")) >= bd),
    }


def with_key_date_and_source(df: DataFrame, created_date: Column) -> DataFrame:
    """key_date and source of each snapshot row from its creation date.

    key_date is the creation date when the offer expires one calendar month
    after creation, else the expiry date minus one month (clamped to month-end).
    source is 'carry over' when the creation month ended before the snapshot date.
    """
    key_date = offer_key_date(created_date, utc_date("expires_at"))
    return df.withColumn("key_date", key_date).withColumn("source", offer_source_by_creation(created_date))


def offer_key_date(created_date: Column, expiry_date: Column) -> Column:
    """Creation date when expiry is one calendar month after creation, else expiry minus one month."""
    return F.when(month_diff(expiry_date, created_date) == 1, created_date).otherwise(shift_months(expiry_date, -1))


def offer_source_by_creation(created_date: Column, snapshot_date: str | Column = "business_date") -> Column:
    """'carry over' when the creation month ended before the snapshot date, else 'new'."""
    snap = F.col(snapshot_date) if isinstance(snapshot_date, str) else snapshot_date
    return F.when(month_end(created_date) < snap, F.lit("carry over")).otherwise(F.lit("new"))


def offer_limit_column() -> Column:
    """Installment limit when it parses above 0, else the overdraft limit likewise."""
    return F.coalesce(
        positive_or_null(parse_amount("installment_initial_facility_limit")),
        positive_or_null(parse_amount("overdraft_initial_facility_limit")),
    )


def offer_active_snapshot(offers: DataFrame, as_of: dt.date = AS_OF, start: dt.date = REPORT_START) -> DataFrame:
    """Enabled offers at each month-end and the as-of day, newest per customer (ties kept)."""
    filters = snapshot_filters(offers, as_of, start)
    cond = filters["date"] & filters["enabled"] & filters["customer"] & filters["expiry"] & filters["agreement"]
    kept = offers.where(cond)
    # Exact repeats do not change a dense rank, so they are collapsed after ranking, on far fewer rows.
    newest = top_ties(kept, ["customer_id", "business_date"], [desc("created_at"), desc("updated_at")]).distinct()
    out = with_key_date_and_source(newest.withColumn("limit_offer", offer_limit_column()), utc_date("created_at"))
    return out.select(*SNAPSHOT_COLUMNS)


def offer_date_override(
    snapshot: DataFrame, overrides: dict[str, str] | None = None
) -> DataFrame:
    """Recompute key_date and source after moving listed creation dates to replacement dates."""
    overrides = overrides if overrides is not None else {"2025-06-30": "2025-07-01"}
    created = utc_date("created_at")
    effective = created
    for src, dst in overrides.items():
        effective = F.when(created == lit_date(src), lit_date(dst)).otherwise(effective)
    base = snapshot.drop("key_date", "source").withColumn("effective_created_date", effective)
    return with_key_date_and_source(base, F.col("effective_created_date"))


def offer_source_by_continuity(snapshot: DataFrame) -> DataFrame:
    """Month-end rows: 'carry over' when the customer had the same product at the previous month-end."""
    month_ends = snapshot.where(is_month_end("business_date"))
    prev = (
        month_ends.select(
            "customer_id",
            "product_code",
            F.last_day(F.add_months("business_date", 1)).alias("business_date"),
        )
        .distinct()
        .withColumn("_had_prev", F.lit(True))
    )
    joined = month_ends.join(prev, ["customer_id", "product_code", "business_date"], "left")
    return joined.select(
        "business_date",
        "loan_offer_id",
        "customer_id",
        "product_code",
        F.when(F.col("_had_prev"), F.lit("carry over")).otherwise(F.lit("new")).alias("source_continuity"),
    )


def offer_source_by_refresh(offers: DataFrame, month: str = "2025-10") -> DataFrame:
    """One month's enabled offers: new when created in it, carry over when only refreshed in it."""
    from ..functions.dates import month_first_day, month_last_day

    first, last = month_first_day(month), month_last_day(month)
    rows = offers.where(
        (F.col("business_date") == lit_date(last))
        & (F.col("offer_status") == "ENABLED")
        & F.col("customer_id").isNotNull()
    ).distinct()
    def in_month(c: str) -> Column:
        return utc_date(c).between(lit_date(first), lit_date(last))

    source = F.when(in_month("created_at"), F.lit("new")).when(in_month("updated_at"), F.lit("carry over"))
    labelled = rows.withColumn("source", source).where(F.col("source").isNotNull())
    newest = top_ties(labelled, ["customer_id", "source"], [desc("created_at"), desc("updated_at")])
    return newest.select("loan_offer_id", "customer_id", "source", "product_code", "created_at", "updated_at")


# ---------------------------------------------------------------- enrichments


def offer_demographics(snapshot: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF, how: str = "left") -> DataFrame:
    """Same-day customer row of each offer: age (year boundaries to as_of) and age tier.

    A true left join: offers without a customer row keep tier 'Unknown'.
    """
    cust = customers.select(
        "customer_id", "business_date", "date_of_birth", "customer_status", "province"
    ).distinct()
    joined = snapshot.join(cust, ["customer_id", "business_date"], how)
    age = year_diff(lit_date(as_of), F.col("date_of_birth"))
    return joined.withColumn("age", age).withColumn(
        "age_tier", band("age", AGE_TIER_EDGES, AGE_TIER_LABELS, right_closed=True, null_label="Unknown")
    )


def campaign_priority(lists: DataFrame) -> DataFrame:
    """Best eligible list row per customer and calendar month.

    Eligible rows passed underwriting and were uploaded.  BAU rows are dropped
    for a customer who passed the credit test list on the same day.  Ranking:
    list priority, latest upload day, then smallest (category, score bin, risk group).
    """
    eligible = lists.where(
        (F.col("waterfall_failure_step") == F.lit(PASSED_STEP)) & (F.col("flag_offer_upload") == F.lit("Yes"))
    )
    ct_passed = (
        lists.where((F.col("list_name") == "CREDIT_TEST") & (F.col("waterfall_failure_step") == F.lit(PASSED_STEP)))
        .select("customer_id", "business_date")
        .distinct()
    )
    seg = F.lit(None).cast("string")
    rank = F.lit(None).cast("int")
    for name, label, r in CAMPAIGN_LISTS:
        seg = F.when(F.col("list_name") == name, F.lit(label)).otherwise(seg)
        rank = F.when(F.col("list_name") == name, F.lit(r)).otherwise(rank)
    tagged = eligible.withColumn("campaign_segment", seg).withColumn("_rank", rank).where(F.col("_rank").isNotNull())
    bau = tagged.where(F.col("list_name") == "BAU").join(ct_passed, ["customer_id", "business_date"], "left_anti")
    others = tagged.where(F.col("list_name") != "BAU")
    rows = bau.unionByName(others).select(
        "customer_id",
        month_start("business_date").alias("month"),
        "business_date",
        "_rank",
        "campaign_segment",
        F.col("category").alias("campaign_category"),
        F.when(F.col("list_name") == "WEEKLY", F.lit(None).cast("string"))
        .otherwise(F.col("ews_calibrated_scores_bin"))
        .alias("ews_calibrated_scores_bin"),
        "risk_group",
    )
    best = top_row(
        rows,
        ["customer_id", "month"],
        [
            asc("_rank"),
            desc("business_date"),
            asc("campaign_category", nulls_last=True),
            asc("ews_calibrated_scores_bin", nulls_last=True),
            asc("risk_group", nulls_last=True),
        ],
    )
    return best.drop("_rank", "business_date")


CAMPAIGN_FIELDS = ["campaign_segment", "campaign_category", "ews_calibrated_scores_bin", "risk_group"]


def campaign_lookback(month_lists: DataFrame) -> DataFrame:
    """Per (customer, target month): each campaign field from the first offset month that has it.

    Each list month is copied to the target months it can serve (month - offset),
    so one equi-join on (customer, month) replaces four lookback joins.
    """
    copies = []
    for prio, off in enumerate(LOOKBACK_OFFSETS):
        copies.append(
            month_lists.select(
                "customer_id",
                F.add_months("month", -off).alias("month"),
                F.lit(prio).alias("_prio"),
                *CAMPAIGN_FIELDS,
            )
        )
    spread = copies[0]
    for c in copies[1:]:
        spread = spread.unionByName(c)
    labels = [str(o) if o <= 0 else f"+{o}" for o in LOOKBACK_OFFSETS]
    prov = F.lit(None).cast("string")
    for prio in reversed(range(len(labels))):
        prov = F.when(F.col("_seg_prio") == prio, F.lit(labels[prio])).otherwise(prov)
    agg = spread.groupBy("customer_id", "month").agg(
        *[first_non_null_by(F.col("_prio"), F.col(f)).alias(f) for f in CAMPAIGN_FIELDS],
        F.min(F.when(F.col("campaign_segment").isNotNull(), F.col("_prio"))).alias("_seg_prio"),
    )
    return agg.withColumn("lookback_offset", prov).drop("_seg_prio")


def campaign_segmentation(snapshot: DataFrame, lists: DataFrame) -> DataFrame:
    """Snapshot rows with campaign segment, category, risk score bin and risk group (row count unchanged)."""
    lookup = campaign_lookback(campaign_priority(lists))
    joined = snapshot.withColumn("_month", month_start("business_date")).join(
        lookup.withColumnRenamed("month", "_month"), ["customer_id", "_month"], "left"
    )
    fallback = F.when(F.col("product_code") == "PAYLATER", F.lit(FALLBACK_PAYLATER)).otherwise(F.lit(FALLBACK_OTHER))
    return (
        joined.withColumn("campaign_segment", F.coalesce("campaign_segment", fallback))
        .withColumn("campaign_category", F.coalesce("campaign_category", fallback))
        .withColumn("lookback_offset", F.coalesce("lookback_offset", F.lit("fallback")))
        .drop("_month")
    )


# ---------------------------------------------------------------- conversions


def facility_originations(vintage: DataFrame, start: dt.date = REPORT_START) -> DataFrame:
    """Month-on-book-zero drawdowns per (customer, deal type, facility start): limit, drawn, first utilisation."""
    current = current_vintage(
        vintage, "mob", "facility_start_date", "lfs_customer_id", "deal_type", "plafond_facility", "plafond", "outstanding_balance"
    ).where((F.col("mob") == 0) & (F.col("facility_start_date") >= lit_date(start)))
    agg = current.groupBy("lfs_customer_id", "deal_type", "facility_start_date").agg(
        F.max("plafond_facility").alias("plafond_facility"),
        F.sum("plafond").alias("plafond"),
        (-F.sum("outstanding_balance")).alias("outstanding"),
    )
    util = F.round(F.try_divide(F.col("plafond"), F.nullif(F.col("plafond_facility"), F.lit(0))), 2).cast("double")
    return agg.withColumn("util_first", util)


def limit_tier(limit: str | Column = "limit_offer") -> Column:
    """'<5M' below 5M; 5M up to 10M inclusive is '5-10M'; above 10M up to 20M inclusive '10-20M'; then '>20M'."""
    x = F.col(limit) if isinstance(limit, str) else limit
    low, mid, high = LIMIT_TIER_EDGES
    return (
        F.when(x.isNull(), F.lit("Unknown"))
        .when(x < low, F.lit(LIMIT_TIER_LABELS[0]))
        .when(x <= mid, F.lit(LIMIT_TIER_LABELS[1]))
        .when(x <= high, F.lit(LIMIT_TIER_LABELS[2]))
        .otherwise(F.lit(LIMIT_TIER_LABELS[3]))
    )


def takeup_same_month(snapshot: DataFrame, originations: DataFrame, customers: DataFrame) -> DataFrame:
    """Flag offers whose person starts a facility strictly after the key date, in the key date's month.

    Offers and originations meet through the person (id_number) and the
    calendar month, so the join is an equi-join on (person, month) with a
    residual date filter; matches are reduced to one row per offer before
    the left join back, so the snapshot keeps its row count.
    """
    links = person_links(customers)
    person_orig = (
        originations.join(links.withColumnRenamed("customer_id", "lfs_customer_id"), ["lfs_customer_id"], "inner")
        .select("id_number", "facility_start_date", "plafond_facility", month_start("facility_start_date").alias("_m"))
        .distinct()
    )
    offer_person = (
        snapshot.select("business_date", "loan_offer_id", "customer_id", "key_date")
        .join(links, ["customer_id"], "inner")
        .withColumn("_m", month_start("key_date"))
    )
    matched = (
        offer_person.join(person_orig, ["id_number", "_m"], "inner")
        .where(F.col("facility_start_date") > F.col("key_date"))
        .groupBy("business_date", "loan_offer_id")
        .agg(F.min(F.struct(F.col("facility_start_date").alias("d"), (-F.col("plafond_facility")).alias("np"))).alias("_b"))
        .select(
            "business_date",
            "loan_offer_id",
            F.col("_b.d").alias("facility_start_date"),
            (-F.col("_b.np")).alias("plafond_facility"),
        )
    )
    out = snapshot.join(matched, ["business_date", "loan_offer_id"], "left")
    return out.withColumn(
        "flag_disburse", F.when(F.col("facility_start_date").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    ).withColumn("limit_tier", limit_tier("limit_offer"))


def takeup_detail(
    offers: DataFrame,
    lists: DataFrame,
    vintage: DataFrame,
    customers: DataFrame,
    as_of: dt.date = AS_OF,
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """Snapshot offers with campaign and conversion columns: the take-up marts' detail rows (all months)."""
    snap = snapshot if snapshot is not None else offer_active_snapshot(offers, as_of)
    campaigns = campaign_segmentation(snap, lists)
    return takeup_same_month(campaigns, facility_originations(vintage), customers)


def complete_months(detail: DataFrame, as_of: dt.date = AS_OF, start: dt.date = REPORT_START) -> DataFrame:
    """Detail rows whose key date falls in a complete month: [start, first day of as_of's month)."""
    first_of_month = dt.date(as_of.year, as_of.month, 1)
    return detail.where(F.col("key_date").between(lit_date(start), lit_date(first_of_month - dt.timedelta(days=1))))


def takeup_measures(detail: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Offered and converted customers and limits per ``dims``, with both take-up rates.

    Distinct customers are counted in two steps (customer grain, then
    dimension grain) so no Expand of the rows is needed for the two distinct
    counts, and each offer row's limit counts once.
    """
    dims = list(dims)
    rows = detail.withColumn("offer_month", month_label("key_date"))
    per_customer = rows.groupBy(*dims, "customer_id").agg(
        F.sum("limit_offer").alias("_limit"),
        F.sum(F.when(F.col("flag_disburse") == 1, F.col("limit_offer"))).alias("_limit_disb"),
        F.max("flag_disburse").alias("_disb"),
    )
    agg = per_customer.groupBy(*dims).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_customers"),
        F.sum("_limit").cast("double").alias("total_limit"),
        count_if(F.col("_disb") == 1).alias("customers_disbursed"),
        F.coalesce(F.sum("_limit_disb"), F.lit(0.0)).cast("double").alias("total_limit_disbursed"),
    )
    return agg.withColumn("take_up_rate_pct_by_customer", pct("customers_disbursed", "total_customers", 2)).withColumn(
        "take_up_rate_pct_by_limit", pct("total_limit_disbursed", "total_limit", 2)
    )


def takeup_rate_cube(detail: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The take-up mart: measures per offer month, source, campaign, product, risk bracket and limit tier."""
    return takeup_measures(complete_months(detail, as_of), CUBE_DIMS).select(*CUBE_DIMS, *MEASURE_COLUMNS)


MEASURE_COLUMNS = [
    "total_customers",
    "total_limit",
    "customers_disbursed",
    "total_limit_disbursed",
    "take_up_rate_pct_by_customer",
    "take_up_rate_pct_by_limit",
]


def takeup_monthly_summary(detail: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Take-up by offer month, source and campaign segment, recounted from the detail rows."""
    dims = ["offer_month", "source", "campaign_segment"]
    return takeup_measures(complete_months(detail, as_of), dims).select(*dims, *MEASURE_COLUMNS)


def cube_mismatches(cube: DataFrame, detail: DataFrame, dims: Sequence[str] = CUBE_DIMS, as_of: dt.date = AS_OF) -> DataFrame:
    """Groups of detail rows without exactly one cube row, or whose customers or limit differ from a direct count."""
    direct = complete_months(detail, as_of).withColumn("offer_month", month_label("key_date")).groupBy(*dims).agg(
        F.countDistinct("customer_id").alias("customers"), F.sum("limit_offer").cast("double").alias("limit"), F.lit(0).alias("cube_rows")
    )
    negated = cube.select(*dims, (-F.col("total_customers")).alias("customers"), (-F.col("total_limit")).alias("limit"), F.lit(1).alias("cube_rows"))
    both = direct.unionByName(negated).groupBy(*dims).agg(
        F.sum("customers").alias("customers"), F.sum("limit").alias("limit"), F.max(F.abs("limit")).alias("_largest"), F.sum("cube_rows").alias("cube_rows")
    )
    return both.where((F.col("customers") != 0) | (F.col("cube_rows") != 1) | (F.abs("limit") > 1e-9 * F.col("_largest"))).drop("_largest")


def check_cube(cube: DataFrame, detail: DataFrame, dims: Sequence[str] = CUBE_DIMS, as_of: dt.date = AS_OF) -> None:
    """Raise when a take-up cube disagrees with its detail rows."""
    bad = cube_mismatches(cube, detail, dims, as_of).limit(1).collect()
    if bad:
        raise AssertionError(f"take-up cube disagrees with its detail rows: {bad[0].asDict()}")


# ---------------------------------------------------------------- reports on the snapshot


def offer_cohort_report(labelled: DataFrame) -> DataFrame:
    """Per snapshot date: active, new, carry-over, agreed and disbursed customers."""
    agreed_in_month = month_start(utc_date("agreement_agreed_at")) == month_start("business_date")
    per_customer = labelled.groupBy("business_date", "customer_id").agg(
        F.max(F.when(F.col("source") == "new", 1)).alias("_new"),
        F.max(F.when(F.col("source") == "carry over", 1)).alias("_co"),
        F.max(F.when(agreed_in_month, 1)).alias("_agreed"),
        F.max(F.when(F.col("flag_disburse") == 1, 1)).alias("_disb"),
    )
    return per_customer.groupBy("business_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_customers"),
        F.count("_new").cast("bigint").alias("new_customers"),
        F.count("_co").cast("bigint").alias("carry_over_customers"),
        F.count("_agreed").cast("bigint").alias("agreed_customers"),
        F.count("_disb").cast("bigint").alias("disbursed_customers"),
    )


def takeup_alerts(detail: DataFrame, as_of: dt.date = AS_OF, floor: float = 2.0, max_drop: float = 1.0) -> DataFrame:
    """Monthly rate per product with low-rate, drop and halving alerts against the previous month."""
    rates = takeup_measures(complete_months(detail, as_of), ["offer_month", "product_code"]).select(
        "offer_month", "product_code", F.col("take_up_rate_pct_by_customer").alias("rate")
    )
    prev = rates.select(
        F.date_format(F.add_months(F.to_date(F.concat("offer_month", F.lit("-01"))), 1), "yyyy-MM").alias(
            "offer_month"
        ),
        "product_code",
        F.col("rate").alias("prev_rate"),
    )
    out = rates.join(prev, ["offer_month", "product_code"], "left")
    has_prev = F.col("prev_rate").isNotNull()
    return (
        out.withColumn("alert_low", F.coalesce(F.col("rate") < floor, F.lit(False)))
        .withColumn("alert_drop", has_prev & F.coalesce(F.col("prev_rate") - F.col("rate") > max_drop, F.lit(False)))
        .withColumn("alert_halved", has_prev & F.coalesce(F.col("rate") < F.col("prev_rate") / 2, F.lit(False)))
        .withColumn("any_alert", F.col("alert_low") | F.col("alert_drop") | F.col("alert_halved"))
        .select("offer_month", "product_code", "rate", "prev_rate", "alert_low", "alert_drop", "alert_halved", "any_alert")
    )


def measure_rollup(cube: DataFrame, dims: Sequence[str] = ("offer_month", "product_code")) -> DataFrame:
    """Re-aggregate the take-up mart over ``dims``: sums, millions, remainders and rates as ratios of sums."""
    agg = cube.groupBy(*dims).agg(
        F.sum("total_customers").cast("bigint").alias("customer_rows"),
        F.sum("customers_disbursed").cast("bigint").alias("disbursed_rows"),
        F.sum("total_limit").alias("_limit"),
        F.sum("total_limit_disbursed").alias("_limit_disb"),
    )
    return agg.select(
        *dims,
        "customer_rows",
        "disbursed_rows",
        (F.col("_limit") / 1e6).alias("limit_mn"),
        (F.col("_limit_disb") / 1e6).alias("disbursed_limit_mn"),
        ((F.col("_limit") - F.col("_limit_disb")) / 1e6).alias("not_disbursed_limit_mn"),
        pct("disbursed_rows", "customer_rows", 2).alias("rate_by_customer"),
        pct("_limit_disb", "_limit", 2).alias("rate_by_limit"),
    )


def random_sample(snapshot: DataFrame, n: int = 20, seed: int = 7) -> DataFrame:
    """A repeatable sample of ``n`` rows: order by a hash of the key and the seed.

    The hash depends only on the row's key and the seed, so the same rows come
    out on any cluster and partitioning; ``limit`` after the sort is a top-k.
    """
    h = F.xxhash64(F.lit(seed), F.col("business_date"), F.col("loan_offer_id"))
    return (
        snapshot.withColumn("_h", h)
        .orderBy("_h", "business_date", "loan_offer_id")
        .limit(n)
        .select("business_date", "loan_offer_id", "customer_id", "product_code", "limit_offer", "source")
    )


# ---------------------------------------------------------------- whole-dashboard refresh


def takeup_dashboard_refresh(spark: SparkSession, root: str, as_of: dt.date = AS_OF, store: StageStore | None = None) -> DataFrame:
    """Run the take-up dashboard from raw tables to both marts, resumably.

    Every stage is written with a fingerprint of its inputs and as_of; a rerun
    reuses the stages already written for the same inputs, so a stopped
    refresh resumes from the first missing stage.  Both marts are backed up
    before they are replaced, and the stages are checked for row conservation
    and duplicate keys.
    """
    from ..sources.store import input_fingerprint
    from .quality import assert_stages_sound
    from .scores import score_attach, score_unify

    data = LendingData(spark, root)
    store = store or StageStore(spark)
    paths = [f"{root.rstrip('/')}/{t}.parquet" for t in
             ("loan_offers", "bank_customers", "eligibility_lists", "model_scores", "loan_vintage")]
    fp = input_fingerprint(spark, paths, {"as_of": as_of.isoformat(), "root": root})

    snapshot = store.stage("takeup_snapshot", lambda: offer_active_snapshot(data.offers, as_of), fp,
                           partition_by=["business_date"])
    demographics = store.stage("takeup_demographics", lambda: offer_demographics(snapshot, data.customers, as_of), fp)
    unified = store.stage("takeup_unified_scores", lambda: score_unify(data.scores), fp)
    campaigns = store.stage(
        "takeup_campaigns", lambda: score_attach(campaign_segmentation(snapshot, data.lists), unified), fp
    )
    labelled = store.stage(
        "takeup_labelled", lambda: takeup_same_month(campaigns, facility_originations(data.vintage), data.customers), fp
    )
    assert_stages_sound({"snapshot": snapshot, "demographics": demographics, "campaigns": campaigns,
                         "labelled": labelled}, ["business_date", "loan_offer_id"])

    store.backup("takeup_cube")
    store.backup("takeup_monthly_summary")
    cube = store.replace("takeup_cube", takeup_rate_cube(labelled, as_of), check=lambda c: check_cube(c, labelled, as_of=as_of))
    store.replace("takeup_monthly_summary", takeup_monthly_summary(labelled, as_of))
    return cube


# ---------------------------------------------------------------- table-folder entry points


def build_offer_active_snapshot(spark: SparkSession, root: str) -> DataFrame:
    snap = stages.snapshot(spark, root)
    return write_stage(spark, "offer_snapshot", snap, partition_by=["business_date"]).select(*SNAPSHOT_COLUMNS)


def build_offer_demographics(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    out = offer_demographics(stages.snapshot(spark, root), d.customers).select(
        "business_date", "loan_offer_id", "customer_id", "date_of_birth", "age", "age_tier",
        "customer_status", "province",
    )
    return write_stage(spark, "offer_demographics", out)


def build_campaign_segmentation(spark: SparkSession, root: str) -> DataFrame:
    out = _detail(spark, root).select("business_date", "loan_offer_id", "customer_id", *CAMPAIGN_FIELDS)
    return write_stage(spark, "offer_campaigns", out)


def build_facility_originations(spark: SparkSession, root: str) -> DataFrame:
    return facility_originations(LendingData(spark, root).vintage)


def build_takeup_same_month(spark: SparkSession, root: str) -> DataFrame:
    return _detail(spark, root).select(
        "business_date", "loan_offer_id", "customer_id", "key_date", "flag_disburse", "facility_start_date",
        "plafond_facility", "limit_tier",
    )


def _detail(spark: SparkSession, root: str) -> DataFrame:
    return stages.takeup_detail(spark, root)


def build_takeup_rate_cube(spark: SparkSession, root: str) -> DataFrame:
    store = StageStore(spark)
    detail = _detail(spark, root)
    store.backup("takeup_cube")
    return store.replace("takeup_cube", takeup_rate_cube(detail), check=lambda cube: check_cube(cube, detail))


def build_takeup_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return write_stage(spark, "takeup_monthly_summary", takeup_monthly_summary(_detail(spark, root)))


def build_takeup_dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    return takeup_dashboard_refresh(spark, root)


def build_offer_source_by_continuity(spark: SparkSession, root: str) -> DataFrame:
    return offer_source_by_continuity(stages.snapshot(spark, root))


def build_offer_source_by_refresh(spark: SparkSession, root: str) -> DataFrame:
    return offer_source_by_refresh(LendingData(spark, root).offers)


def build_offer_date_override(spark: SparkSession, root: str) -> DataFrame:
    out = offer_date_override(stages.snapshot(spark, root))
    return out.select("business_date", "loan_offer_id", "customer_id", "effective_created_date", "key_date", "source")


def build_offer_cohort_report(spark: SparkSession, root: str) -> DataFrame:
    return offer_cohort_report(_detail(spark, root))


def build_takeup_alerts(spark: SparkSession, root: str) -> DataFrame:
    return takeup_alerts(_detail(spark, root))


def build_measure_rollup(spark: SparkSession, root: str) -> DataFrame:
    return measure_rollup(takeup_rate_cube(_detail(spark, root)))


def build_random_sample(spark: SparkSession, root: str) -> DataFrame:
    return random_sample(stages.snapshot(spark, root))


# ---------------------------------------------------------------- agreements, funnel and eligibility


def offer_exceptions(offers: DataFrame, facilities: DataFrame, customers: DataFrame) -> DataFrame:
    """Agreed offers that never led to a facility, or whose person's facility began in an earlier month."""
    agreed_rows = offers.where(F.col("agreement_agreed_at").isNotNull()).select(
        "loan_offer_id", "customer_id", "created_at", "agreement_agreed_at", "event_time"
    ).distinct()
    agreed = top_row(agreed_rows, ["loan_offer_id"], [desc("event_time")]).drop("event_time")
    links = person_links(customers)
    fac = (
        facilities.select(F.col("cif").alias("customer_id"), "facility_reference", "start_date").distinct()
        .join(links, ["customer_id"], "inner").select("id_number", "start_date").distinct()
    )
    created = utc_date("created_at")
    pairs = (
        agreed.join(links, ["customer_id"], "inner")
        .join(fac, ["id_number"], "inner")
        .groupBy("loan_offer_id")
        .agg(
            F.min(F.when(F.col("start_date") >= created, F.col("start_date"))).alias("_after"),
            F.max(F.when(F.col("start_date") < created, F.col("start_date"))).alias("_before"),
        )
    )
    out = agreed.join(pairs, ["loan_offer_id"], "left")
    exception = (
        F.when(F.col("_after").isNull() & F.col("_before").isNull(), F.lit("agreed_not_disbursed"))
        .when(F.col("_after").isNull() & (month_start("_before") < month_start(created)), F.lit("disbursed_before_offer"))
    )
    return out.withColumn("exception", exception).where(F.col("exception").isNotNull()).select(
        "loan_offer_id", "customer_id", "created_at", "agreement_agreed_at", "exception",
        F.col("_before").alias("last_start_before"),
    )


APPLY_EVENT = "Loan Form Started"


def application_funnel(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Monthly offered, applied and approved customers per product with step conversion rates."""
    month_rows = snapshot.where(is_month_end("business_date")).select(
        "customer_id", "product_code", month_label("business_date").alias("month"),
        (month_start(utc_date("agreement_agreed_at")) == month_start("business_date")).alias("_agreed"),
    )
    per_cust = month_rows.groupBy("month", "product_code", "customer_id").agg(
        F.max(F.coalesce("_agreed", F.lit(False))).alias("_approved")
    )
    applied = (
        events.where((F.col("event_name") == APPLY_EVENT) & F.col("customer_id").isNotNull())
        .select("customer_id", month_label(utc_date("event_time")).alias("month"))
        .distinct()
        .withColumn("_applied", F.lit(True))
    )
    joined = per_cust.join(applied, ["customer_id", "month"], "left")
    agg = joined.groupBy("month", "product_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("offered"),
        count_if(F.col("_applied")).alias("applied"),
        count_if(F.col("_approved")).alias("approved"),
    )
    return agg.withColumn("apply_rate", pct("applied", "offered", 2)).withColumn(
        "approval_rate", pct("approved", "applied", 2)
    )


def eligibility_summary(lists: DataFrame) -> DataFrame:
    """Per list and month: rows, customers, customers passing underwriting, uploaded, and both on one row."""
    passed = F.col("waterfall_failure_step").startswith("99.")
    uploaded = F.col("flag_offer_upload") == "Yes"
    per_cust = lists.groupBy("list_name", month_label("business_date").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(passed.cast("int")).alias("_p"),
        F.max(uploaded.cast("int")).alias("_u"),
        F.max((passed & uploaded).cast("int")).alias("_pu"),
    )
    return per_cust.groupBy("list_name", "month").agg(
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        count_if(F.col("_p") == 1).alias("passed"),
        count_if(F.col("_u") == 1).alias("uploaded"),
        count_if(F.col("_pu") == 1).alias("passed_uploaded"),
    )


def underwriting_waterfall(lists: DataFrame) -> DataFrame:
    """Customers stopped at each ordered underwriting check, entering it and remaining after it."""
    step = F.col("waterfall_failure_step")
    rows = lists.select(
        "list_name", month_label("business_date").alias("month"), "customer_id",
        F.substring(step, 1, 2).try_cast("bigint").alias("step_number"),
        F.expr("substring(waterfall_failure_step, instr(waterfall_failure_step, '. ') + 2)").alias("step_label"),
    ).where(F.col("step_number").isNotNull())
    labels = rows.groupBy("list_name", "month", "step_number").agg(F.min("step_label").alias("step_label"))
    per_cust = rows.groupBy("list_name", "month", "customer_id").agg(F.max("step_number").alias("step_number"))
    stopped = per_cust.groupBy("list_name", "month", "step_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers_stopped")
    )
    w = Window.partitionBy("list_name", "month").orderBy(F.col("step_number").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    out = stopped.withColumn("customers_entering", F.sum("customers_stopped").over(w).cast("bigint"))
    return out.join(labels, ["list_name", "month", "step_number"], "left").select(
        "list_name", "month", "step_number", "step_label", "customers_stopped", "customers_entering",
        (F.col("customers_entering") - F.col("customers_stopped")).alias("customers_remaining"),
    )


# Default parameters of the offer-limit rule.
RISK_MULTIPLIERS = {"LOW": 3.0, "MEDIUM": 2.0, "HIGH": 1.0}
PRODUCT_CAPS = {"INSTALLMENT_LOAN": 50_000_000.0, "OVERDRAFT_LINE": 30_000_000.0, "PAYLATER": 10_000_000.0}
REGULATORY_CAP = 50_000_000.0


def offer_limit(lists: DataFrame, customers: DataFrame, multipliers: dict[str, float] | None = None,
                caps: dict[str, float] | None = None, regulatory_cap: float = REGULATORY_CAP,
                profiles: DataFrame | None = None) -> DataFrame:
    """Offer limit per uploaded, passed list row: least of income x risk multiplier, product cap and regulatory cap.

    Income is the newest positive monthly income in ``profiles``.  For customers who state none, their mean
    month-end balance stands in, and ``income_source`` says so.  Rows without a risk group or
    income get a null limit.
    """
    multipliers = multipliers or RISK_MULTIPLIERS
    caps = caps or PRODUCT_CAPS
    income = customers.distinct().groupBy("customer_id").agg(F.avg(F.col("total_balance").cast("double")).alias("_balance"))
    if profiles is None:
        income = income.withColumn("_stated", F.lit(None).cast("double"))
    else:
        stated = newest_stated(profiles, F.when(F.col("monthly_income") > 0, F.col("monthly_income").cast("double")), "_stated")
        income = income.join(stated, ["customer_id"], "full")
    income = income.select(
        "customer_id", F.coalesce("_stated", "_balance").alias("income"),
        F.when(F.col("_stated").isNotNull(), F.lit("stated")).when(F.col("_balance").isNotNull(), F.lit("mean balance")).alias("income_source"))
    rows = lists.where((F.col("waterfall_failure_step").startswith("99.")) & (F.col("flag_offer_upload") == "Yes")).select(
        "business_date", "customer_id", "list_name", "product_code", "risk_group"
    ).distinct()
    mult = F.lit(None).cast("double")
    for g, m in multipliers.items():
        mult = F.when(F.col("risk_group") == g, F.lit(m)).otherwise(mult)
    cap = F.lit(None).cast("double")
    for p, c in caps.items():
        cap = F.when(F.col("product_code") == p, F.lit(c)).otherwise(cap)
    out = rows.join(income, ["customer_id"], "left").withColumn("risk_multiplier", mult).withColumn("product_cap", cap)
    raw = F.col("income") * F.col("risk_multiplier")
    limit = F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(0.0)), F.coalesce("product_cap", F.lit(regulatory_cap)),
                                            F.lit(regulatory_cap)))
    return out.withColumn("regulatory_cap", F.lit(regulatory_cap)).withColumn("offer_limit", limit)


def offer_history_features(snapshot: DataFrame, offers: DataFrame, unified_scores: DataFrame) -> DataFrame:
    """Per snapshot offer: earlier offers, those never taken, fatigue, days since first offer, score bins and trend.

    Earlier offers are counted by placing each snapshot row among its
    customer's offers in creation order (a window over one customer's few
    offers) instead of pairing rows with offers.
    """
    per_offer = offers.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "loan_offer_id").agg(
        F.min("created_at").alias("created_at"),
        F.max(F.col("agreement_agreed_at").isNotNull().cast("int")).alias("_taken"),
    )
    first = per_offer.groupBy("customer_id").agg(F.min("created_at").alias("_first"))
    items = per_offer.select("customer_id", "created_at", F.lit(1).alias("_item"),
                             (1 - F.col("_taken")).alias("_not_taken"), F.lit(None).cast("string").alias("_probe_id"),
                             F.lit(None).cast("date").alias("_probe_date"))
    probes = snapshot.select("customer_id", "created_at", F.lit(0).alias("_item"), F.lit(0).alias("_not_taken"),
                             F.col("loan_offer_id").alias("_probe_id"), F.col("business_date").alias("_probe_date"))
    # Probes sort before items at the same instant, so only strictly earlier offers are counted.
    w = Window.partitionBy("customer_id").orderBy("created_at", "_item").rowsBetween(Window.unboundedPreceding, 0)
    counted = items.unionByName(probes).select(
        "customer_id", "_item", "_probe_id", "_probe_date",
        F.sum("_item").over(w).cast("bigint").alias("prior_offers"),
        F.sum("_not_taken").over(w).cast("bigint").alias("prior_not_taken"),
    ).where(F.col("_item") == 0).select(
        "customer_id", F.col("_probe_id").alias("loan_offer_id"), F.col("_probe_date").alias("business_date"),
        "prior_offers", "prior_not_taken",
    )
    bins = top_row(
        unified_scores.where(F.col("model_run").isin("propensity_iter5", "propensity_iter4")).select(
            "customer_id", "period", "application_id", "scores_bin",
            F.when(F.col("model_run") == "propensity_iter5", 0).otherwise(1).alias("_run_pref"),
        ),
        ["customer_id", "period"], [asc("_run_pref"), asc("application_id")],
    ).select("customer_id", "period", "scores_bin")
    cur = bins.select("customer_id", F.col("period").alias("_m"), F.col("scores_bin").alias("score_bin"))
    prev = bins.select("customer_id", F.add_months("period", 1).alias("_m"), F.col("scores_bin").alias("prev_score_bin"))
    base = snapshot.select("business_date", "loan_offer_id", "customer_id", month_start("business_date").alias("_m"))
    out = (
        base.join(counted, ["business_date", "loan_offer_id", "customer_id"], "left")
        .join(first, ["customer_id"], "left")
        .join(cur, ["customer_id", "_m"], "left")
        .join(prev, ["customer_id", "_m"], "left")
    )
    return out.select(
        "business_date", "loan_offer_id", "customer_id",
        F.coalesce("prior_offers", F.lit(0)).cast("bigint").alias("prior_offers"),
        F.coalesce("prior_not_taken", F.lit(0)).cast("bigint").alias("prior_not_taken"),
        F.try_divide(F.col("prior_not_taken").cast("double"), F.nullif(F.col("prior_offers"), F.lit(0)).cast("double")).alias("fatigue"),
        F.datediff("business_date", utc_date("_first")).cast("bigint").alias("days_since_first_offer"),
        "prev_score_bin", "score_bin", (F.col("score_bin") - F.col("prev_score_bin")).alias("bin_trend"),
    )


# ---------------------------------------------------------------- take-up through the person, in the offer window


def takeup_in_window(snapshot: DataFrame, facilities: DataFrame, customers: DataFrame, min_lag: int = 0) -> DataFrame:
    """Per month-end, person and retail id: newest offer and whether a facility held that day started in its window."""
    links = person_links(customers)
    offers = snapshot.where(is_month_end("business_date")).join(links, ["customer_id"], "inner")
    newest = top_row(
        offers.select("business_date", "id_number", "customer_id", "loan_offer_id", "created_at", "expires_at"),
        ["business_date", "id_number", "customer_id"], [desc("created_at"), desc("expires_at"), asc("loan_offer_id")],
    )
    fac = facilities.select("business_date", F.col("cif").alias("customer_id"), "facility_reference", "start_date").distinct().join(
        links, ["customer_id"], "inner"
    ).drop("customer_id").distinct()
    created = F.date_add(utc_date("created_at"), min_lag)
    in_window = F.col("start_date").between(created, utc_date("expires_at"))
    matched = newest.join(fac, ["business_date", "id_number"], "inner").groupBy(
        "business_date", "id_number", "customer_id"
    ).agg(
        F.lit(1).alias("_has"),
        F.max(in_window.cast("int")).alias("_take"),
        F.min(F.when(in_window, F.struct((-F.unix_date("start_date")).alias("d"), F.col("facility_reference").alias("r")))).alias("_pick"),
    )
    out = newest.join(matched, ["business_date", "id_number", "customer_id"], "left")
    return out.select(
        "business_date", "id_number", "customer_id", "loan_offer_id", "created_at", "expires_at",
        F.coalesce("_has", F.lit(0)).cast("bigint").alias("flag_has_facility"),
        F.coalesce("_take", F.lit(0)).cast("bigint").alias("flag_takeup"),
        F.col("_pick.r").alias("facility_reference"),
    )


def takeup_eligible_base(window_rows: DataFrame, scope: str = "month") -> DataFrame:
    """Drop people holding a facility their offer did not win (per month, or on every date), one row per person-date."""
    blocked = (F.col("flag_has_facility") == 1) & (F.col("flag_takeup") == 0)
    if scope == "month":
        bad = window_rows.where(blocked).select("business_date", "id_number").distinct()
        kept = window_rows.join(bad, ["business_date", "id_number"], "left_anti")
    elif scope == "all":
        bad = window_rows.where(blocked).select("id_number").distinct()
        kept = window_rows.join(bad, ["id_number"], "left_anti")
    else:
        raise ValueError("scope must be 'month' or 'all'")
    best = top_row(kept, ["business_date", "id_number"], [desc("created_at"), desc("expires_at"), asc("customer_id")])
    return best.select("business_date", "id_number", "customer_id", "loan_offer_id", "created_at", "expires_at",
                       "flag_has_facility", "flag_takeup")


def build_offer_exceptions(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return offer_exceptions(d.offers, d.facilities, d.customers)


def build_application_funnel(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return application_funnel(stages.snapshot(spark, root), d.events)


def build_eligibility_summary(spark: SparkSession, root: str) -> DataFrame:
    return eligibility_summary(LendingData(spark, root).lists)


def build_underwriting_waterfall(spark: SparkSession, root: str) -> DataFrame:
    return underwriting_waterfall(LendingData(spark, root).lists)


def build_offer_limit(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return offer_limit(d.lists, d.customers, profiles=d.profiles)


def build_offer_history_features(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return offer_history_features(stages.snapshot(spark, root), d.offers, stages.unified_scores(spark, root))


def build_takeup_in_window(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return takeup_in_window(stages.snapshot(spark, root), d.facilities, d.customers)


def build_takeup_eligible_base(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return takeup_eligible_base(takeup_in_window(stages.snapshot(spark, root), d.facilities, d.customers))
