"""Collections: which calls and reminders a loan received, and whether its first payment was made.

Flow of the collection study:

    vintage panel -> cohort (first-month drawdowns with an early due day)
    vendor call reports -> cleaned calls (loan key, repaired time, outcome group, flags)
    cohort x calls -> timing features and seven call-segment features (one aggregate)
    cohort x reminders -> reminder features
    vintage -> first-payment label
    -> one feature row per cohort loan -> outcome reports and models.

Call volume per loan and per collector is heavily skewed, so calls are always
reduced by aggregation (which combines map-side) before they meet loans, and
distinct counts are taken in two steps (entity grain, then loan grain)
instead of through Spark's row-multiplying distinct expansion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import day_diff, month_label, month_start, utc_date
from ..functions.numbers import band, count_if, pct, safe_ratio
from ..functions.text import clean_key, loan_id_from_link
from ..operators.relational import asc, desc, top_row
from ..operators.temporal import interval_join
from ..sources.store import StageStore, materialize
from ..sources.tables import LendingData
from . import stages
from .common import AS_OF, current_vintage, person_links, write_stage
from .scores import risk_score_bands

# Vendor call outcomes (matched on the trimmed, upper-cased status) by outcome group.
STATUS_GROUPS = {
    "commitment_payment": ["PTP", "Paid", "Payment Plan", "Broken PTP"],
    "unsuccessful_call": ["No Answer", "No Answer - Auto", "Busy", "Rejected", "Voicemail", "Dropped"],
    "successful_contact_no_commitment": ["Call Back", "Left Message", "Negotiating", "Refuse To Pay"],
    "data_information": ["Invalid Number", "Moved", "Skip Trace"],
    "workflow": ["New", "Transfer", "Reassign"],
    "alternative_channel": ["Chat Sent", "Chat Read"],
    "complaint_escalation": ["Complaint - Conduct", "Complaint - Hardship"],
}
OTHER_GROUP = "other"
OUTCOME_GROUPS = list(STATUS_GROUPS)
# Outcome groups in which the borrower picked up.
PICKUP_GROUPS = ["commitment_payment", "successful_contact_no_commitment", "complaint_escalation"]

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DMY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_FULL_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_TIME = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Call segments of the feature table (overlapping): prefix of the feature columns.
SEGMENTS = ["pred", "manual", "rpc", "tpc", "main", "emergency", "office"]


# Membership test of each call segment on a cleaned call row, as SQL predicates.
SEGMENT_PREDICATES = {
    "pred": "is_predictive",
    "manual": "NOT is_predictive",
    "rpc": "is_rpc",
    "tpc": "is_tpc",
    "main": "phone_type = 'Main Phone'",
    "emergency": "phone_type = 'Emergency Contact'",
    "office": "phone_type = 'Office'",
}


def call_outcome_category(status: str | Column = "status") -> Column:
    s = F.upper(F.trim(F.col(status) if isinstance(status, str) else status))
    expr = None
    for group, values in STATUS_GROUPS.items():
        cond = s.isin(*[v.upper() for v in values])
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(OTHER_GROUP))


def call_day_expr() -> Column:
    d, t = F.trim(F.col("call_date")), F.trim(F.col("call_time"))
    parsed = (
        F.when(d.rlike(_ISO_DATE), F.try_to_date(d, "yyyy-MM-dd"))
        .when(d.rlike(_DMY_DATE), F.try_to_date(d, "dd/MM/yyyy"))
        .when(d.rlike(_FULL_TS), F.try_to_date(F.substring(d, 1, 10), "yyyy-MM-dd"))
    )
    from_time = F.when(
        F.coalesce(d, F.lit("")) == "", F.when(t.rlike(_FULL_TS), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    )
    return F.coalesce(parsed, from_time)


def call_timestamp_repair(call_day: Column) -> Column:
    t = F.trim(F.col("call_time"))
    fmt = F.lit("yyyy-MM-dd HH:mm:ss")
    full = F.when(t.rlike(_FULL_TS), F.try_to_timestamp(t, fmt))
    combined = F.when(
        t.rlike(_TIME) & call_day.isNotNull(),
        F.try_to_timestamp(F.concat(F.date_format(call_day, "yyyy-MM-dd"), F.lit(" "), t), fmt),
    )
    return F.coalesce(full, combined).cast("timestamp_ntz")


def call_detail_clean(calls: DataFrame) -> DataFrame:
    """Distinct vendor call rows with loan key, repaired call day and time, outcome group and flags."""
    return clean_call_rows(calls.distinct())


def clean_call_rows(distinct: DataFrame) -> DataFrame:
    """Row-wise cleaning of vendor call rows (no deduplication; streams dedupe within their watermark)."""
    day = call_day_expr()
    campaign = F.coalesce(F.col("campaign_name"), F.lit(""))
    predictive = F.coalesce(F.col("remark").startswith("Predictive"), F.lit(False))
    channel = (
        F.when(campaign.startswith("ROBOCALL"), F.lit("robocall"))
        .when(campaign.startswith("WA_CHAT"), F.lit("chat"))
        .when(predictive, F.lit("predictive"))
        .otherwise(F.lit("manual"))
    )
    return distinct.select(
        clean_key("card_no").alias("deal_reference"),
        "business_date",
        day.alias("call_day"),
        call_timestamp_repair(day).alias("call_ts"),
        "status",
        call_outcome_category("status").alias("status_category"),
        F.coalesce(F.col("person_contacted") == "RPC", F.lit(True)).alias("is_rpc"),
        F.coalesce(F.col("person_contacted") == "TPC", F.lit(False)).alias("is_tpc"),
        F.coalesce(F.upper(F.trim("status")) == "PTP", F.lit(False)).alias("is_ptp"),
        channel.alias("channel"),
        "collector",
        "phone_type",
        "dpd",
        predictive.alias("is_predictive"),
        "vendor_name",
    )


CLEAN_COLUMNS = [
    "deal_reference", "business_date", "call_day", "call_ts", "status", "status_category", "is_rpc", "is_tpc",
    "is_ptp", "channel", "collector", "phone_type", "dpd",
]


# ---------------------------------------------------------------- loans and cohort


def loan_due_dates(vintage: DataFrame) -> DataFrame:
    """Per loan: start and first due date of its month-on-book-zero row; due falls back to start + 1 month."""
    mob0 = current_vintage(vintage, "mob", "start_date", "first_due_date").where(F.col("mob") == 0)
    first = top_row(mob0.select("deal_reference", "business_date", "start_date", "first_due_date"),
                    ["deal_reference"], [asc("business_date")])
    return first.select(
        "deal_reference", "start_date", "first_due_date",
        F.coalesce(F.col("first_due_date"), F.add_months("start_date", 1)).alias("due_date"),
    )


def collection_cohort(vintage: DataFrame, customers: DataFrame, lists: DataFrame, max_due_day: int = 10) -> DataFrame:
    """First-month drawdowns with a due day of at most ``max_due_day``, partner flag and start-month risk score."""
    mob0 = current_vintage(
        vintage, "mob", "start_date", "facility_start_date", "first_due_date", "lfs_customer_id", "facility_reference", "plafond"
    ).where(
        (F.col("mob") == 0)
        & (month_start("start_date") == month_start("facility_start_date"))
        & F.col("first_due_date").isNotNull()
        & (F.dayofmonth("first_due_date") <= max_due_day)
    )
    loans = top_row(
        mob0.select("deal_reference", "business_date", "lfs_customer_id", "facility_reference", "start_date",
                    "first_due_date", "plafond"),
        ["deal_reference"], [asc("business_date")],
    ).drop("business_date")
    links = person_links(customers)
    partner_people = (
        customers.where((F.col("customer_source") == "PARTNER_WALLET") & F.col("id_number").isNotNull())
        .select("id_number").distinct().withColumn("_partner", F.lit(1))
    )
    lending_people = links.withColumnRenamed("customer_id", "lfs_customer_id")
    partner_flag = (
        lending_people.join(partner_people, ["id_number"], "inner").select("lfs_customer_id").distinct()
        .withColumn("flag_partner", F.lit(1).cast("bigint"))
    )
    scored = lists.where(F.col("ews_calibrated_score").isNotNull()).select(
        "customer_id", month_start("business_date").alias("_m"), "business_date", "ews_calibrated_score"
    )
    person_scores = scored.join(links, ["customer_id"], "inner")
    loan_people = loans.select("deal_reference", "lfs_customer_id", month_start("start_date").alias("_m")).join(
        lending_people, ["lfs_customer_id"], "inner"
    )
    cand = loan_people.join(person_scores, ["id_number", "_m"], "inner").select(
        "deal_reference", "business_date", "ews_calibrated_score"
    )
    best = top_row(cand, ["deal_reference"], [desc("business_date"), asc("ews_calibrated_score")]).select(
        "deal_reference", F.col("ews_calibrated_score").alias("ews_score")
    )
    out = loans.join(partner_flag, ["lfs_customer_id"], "left").join(best, ["deal_reference"], "left")
    return out.select(
        "deal_reference", "lfs_customer_id", "facility_reference", "start_date", "first_due_date", "plafond",
        month_label("first_due_date").alias("cohort_month"),
        F.coalesce("flag_partner", F.lit(0)).cast("bigint").alias("flag_partner"),
        "ews_score",
    )


def first_payment_label(vintage: DataFrame, missing: str = "null", bad_dpd: int = 3) -> DataFrame:
    """Per loan: bad when its month-on-book-one row is more than ``bad_dpd`` days past due."""
    loans = vintage.select("deal_reference").where(F.col("deal_reference").isNotNull()).distinct()
    mob1 = top_row(
        vintage.where(F.col("mob") == 1).select("deal_reference", "loaded_at", "business_date", "dpd"),
        ["deal_reference"], [desc("loaded_at"), desc("business_date")],
    ).select("deal_reference", F.col("dpd").alias("dpd_mob1"), F.lit(True).alias("_has"))
    out = loans.join(mob1, ["deal_reference"], "left")
    bad = F.when(F.col("dpd_mob1") > bad_dpd, F.lit(1)).when(F.col("dpd_mob1").isNotNull(), F.lit(0))
    if missing == "good":
        bad = F.when(F.col("_has").isNull(), F.lit(0)).otherwise(bad)
    elif missing != "null":
        raise ValueError("missing must be 'null' or 'good'")
    return out.select("deal_reference", "dpd_mob1", bad.cast("bigint").alias("flag_bad"),
                      (F.lit(1) - bad).cast("bigint").alias("flag_good"))


# ---------------------------------------------------------------- call features


def call_detail(vintage: DataFrame, clean: DataFrame, days_after_due: int = 60) -> DataFrame:
    """Each loan's cleaned calls from origination to ``days_after_due`` after the due date, with timing bucket."""
    loans = loan_due_dates(vintage).withColumn("_until", F.date_add("due_date", days_after_due))
    joined = interval_join(clean, loans, "deal_reference", "call_day", "start_date", "_until")
    dfd = day_diff("call_day", "due_date")
    bucket = (
        F.when(dfd < 0, F.lit("before")).when(dfd == 0, F.lit("on")).when(dfd <= 3, F.lit("1-3"))
        .when(dfd <= 7, F.lit("4-7")).otherwise(F.lit("later"))
    )
    return joined.select("deal_reference", "due_date", "call_day", "status_category", "channel",
                         dfd.alias("days_from_due"), bucket.alias("timing_bucket"), "collector", "dpd")


def call_summary(detail: DataFrame) -> DataFrame:
    """Per loan: attempts, outcome counts, first and last call, timing buckets, DPD range and rates."""
    per_day = detail.groupBy("deal_reference", "call_day").agg(
        F.count(F.lit(1)).alias("_n"),
        count_if(F.col("status_category") == "commitment_payment").alias("_c"),
        count_if(F.col("status_category") == "unsuccessful_call").alias("_u"),
        count_if(F.col("status_category") == "data_information").alias("_i"),
        *[count_if(F.col("timing_bucket") == b).alias(f"_b{i}") for i, b in enumerate(["before", "on", "1-3", "4-7", "later"])],
        F.min("dpd").alias("_mind"),
        F.max("dpd").alias("_maxd"),
    )
    agg = per_day.groupBy("deal_reference").agg(
        F.sum("_n").cast("bigint").alias("attempts"),
        F.sum("_c").cast("bigint").alias("commitment"),
        F.sum("_u").cast("bigint").alias("unsuccessful"),
        F.sum("_i").cast("bigint").alias("invalid"),
        F.min("call_day").alias("first_call"),
        F.max("call_day").alias("last_call"),
        *[F.sum(f"_b{i}").cast("bigint").alias(n) for i, n in
          enumerate(["calls_before", "calls_on", "calls_1_3", "calls_4_7", "calls_later"])],
        F.min("_mind").alias("min_dpd"),
        F.max("_maxd").alias("max_dpd"),
        F.count(F.lit(1)).cast("bigint").alias("call_days"),
    )
    return agg.withColumn("calls_per_day", safe_ratio("attempts", "call_days")).withColumn(
        "no_answer_rate", safe_ratio("unsuccessful", "attempts")
    ).withColumn("invalid_rate", safe_ratio("invalid", "attempts"))


def cohort_calls(cohort: DataFrame, clean: DataFrame, cutoff_months: int = 1) -> DataFrame:
    """Cleaned calls of cohort loans up to ``cutoff_months`` after the due date: the input of the call features."""
    loans = cohort.select("deal_reference", F.col("first_due_date").alias("due_date"), F.add_months("first_due_date", cutoff_months).alias("_until"))
    return interval_join(clean, loans, "deal_reference", "call_day", None, "_until").drop("_until")


def call_timing_features(cohort: DataFrame, c: DataFrame) -> DataFrame:
    """First and last call before and on-or-after the due date, signed offsets and outcome counts per side, from the cohort's calls ``c``."""
    before = F.col("call_day") < F.col("due_date")
    after = ~before
    cat = F.col("status_category")
    agg = c.groupBy("deal_reference").agg(
        F.min(F.when(before, F.col("call_day"))).alias("first_call_before_due"),
        F.max(F.when(before, F.col("call_day"))).alias("last_call_before_due"),
        F.min(F.when(after, F.col("call_day"))).alias("first_call_after_due"),
        F.max(F.when(after, F.col("call_day"))).alias("last_call_after_due"),
        count_if(before & (cat == "commitment_payment")).alias("commitment_before_due"),
        count_if(after & (cat == "commitment_payment")).alias("commitment_after_due"),
        count_if(before & (cat == "unsuccessful_call")).alias("unsuccessful_before_due"),
        count_if(after & (cat == "unsuccessful_call")).alias("unsuccessful_after_due"),
    )
    out = cohort.select("deal_reference", F.col("first_due_date").alias("due_date")).join(agg, ["deal_reference"], "left")
    counts = ["commitment_before_due", "commitment_after_due", "unsuccessful_before_due", "unsuccessful_after_due"]
    return out.select(
        "deal_reference", "due_date", "first_call_before_due", "last_call_before_due", "first_call_after_due",
        "last_call_after_due",
        day_diff("first_call_before_due", "due_date").alias("diff_first_before"),
        day_diff("last_call_before_due", "due_date").alias("diff_last_before"),
        day_diff("first_call_after_due", "due_date").alias("diff_first_after"),
        day_diff("last_call_after_due", "due_date").alias("diff_last_after"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in counts],
    )


def call_segment_features(cohort: DataFrame, c: DataFrame) -> DataFrame:
    """Seven overlapping call segments x (total, seven outcome groups, distinct collectors) per cohort loan, from the cohort's calls ``c``.

    One pass: calls are first aggregated per (loan, collector), which also
    yields each segment's distinct collectors as a count of collector rows.
    Counts are 0 for loans without calls; collector counts stay null then.
    The measures are written as SQL expressions, one per output column.
    """
    per_collector_aggs = []
    count_cols = []
    for seg, pred in SEGMENT_PREDICATES.items():
        member = f"coalesce({pred}, false)"
        per_collector_aggs.append(F.expr(f"count_if({member})").alias(f"{seg}_total_calls"))
        count_cols.append(f"{seg}_total_calls")
        for g in OUTCOME_GROUPS:
            per_collector_aggs.append(F.expr(f"count_if({member} AND status_category = '{g}')").alias(f"{seg}_{g}"))
            count_cols.append(f"{seg}_{g}")
    per_collector = c.groupBy("deal_reference", "collector").agg(*per_collector_aggs)
    per_loan = per_collector.groupBy("deal_reference").agg(
        *[F.expr(f"CAST(sum({n}) AS BIGINT)").alias(n) for n in count_cols],
        *[F.expr(f"count_if(collector IS NOT NULL AND {seg}_total_calls > 0)").alias(f"{seg}_collectors")
          for seg in SEGMENT_PREDICATES],
    )
    out = cohort.select("deal_reference").join(per_loan, ["deal_reference"], "left")
    ordered = []
    for seg in SEGMENTS:
        ordered.append(f"CAST(coalesce({seg}_total_calls, 0) AS BIGINT) AS {seg}_total_calls")
        ordered += [f"CAST(coalesce({seg}_{g}, 0) AS BIGINT) AS {seg}_{g}" for g in OUTCOME_GROUPS]
        ordered.append(f"CAST({seg}_collectors AS BIGINT) AS {seg}_collectors")
    return out.selectExpr("deal_reference", *ordered)


def reminder_features(cohort: DataFrame, notifications: DataFrame, cutoff_months: int = 1) -> DataFrame:
    """Reminders sent, read and unread per cohort loan, overall and per reminder type, up to due + cutoff."""
    loans = cohort.select("deal_reference", F.col("first_due_date").alias("due_date"))
    notes = notifications.select(
        loan_id_from_link("deep_link").alias("deal_reference"), "notification_code", "notification_status",
        utc_date("notification_created_at").alias("_d"),
    ).where(F.col("deal_reference").isNotNull())
    kept = notes.join(loans, ["deal_reference"], "inner").where(F.col("_d") <= F.add_months("due_date", cutoff_months))
    code, status = F.col("notification_code"), F.col("notification_status")
    read = status == "READ"
    agg = kept.groupBy("deal_reference").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_notif"),
        count_if(read).alias("total_notif_read"),
        count_if(status == "UNREAD").alias("total_notif_unread"),
        count_if(code.startswith("DUE_REMINDER")).alias("reminder_sent"),
        count_if(code.startswith("DUE_REMINDER") & read).alias("reminder_read"),
        count_if(code.startswith("OVERDUE")).alias("dpd_sent"),
        count_if(code.startswith("OVERDUE") & read).alias("dpd_read"),
    )
    cols = ["total_notif", "total_notif_read", "total_notif_unread", "reminder_sent", "reminder_read", "dpd_sent", "dpd_read"]
    out = loans.select("deal_reference").join(agg, ["deal_reference"], "left")
    return out.select("deal_reference", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def collection_feature_table(cohort: DataFrame, vintage: DataFrame, clean: DataFrame, notifications: DataFrame,
                             cutoff_months: int = 1) -> DataFrame:
    """One row per cohort loan: label, timing, call-segment and reminder features (all joins on the loan key).

    The cohort's cleaned calls are stored once and feed both sets of call features.
    """
    calls = materialize(cohort_calls(cohort, clean, cutoff_months))
    label = first_payment_label(vintage).select("deal_reference", "flag_bad", "dpd_mob1")
    timing = call_timing_features(cohort, calls)
    segments = call_segment_features(cohort, calls)
    reminders = reminder_features(cohort, notifications, cutoff_months)
    base = cohort.select("deal_reference", "lfs_customer_id", "cohort_month", "plafond", "ews_score", "flag_partner")
    return (
        base.join(label, ["deal_reference"], "left")
        .join(timing, ["deal_reference"], "left")
        .join(segments, ["deal_reference"], "left")
        .join(reminders, ["deal_reference"], "left")
    )


FEATURE_TABLE_HEAD = ["deal_reference", "lfs_customer_id", "cohort_month", "due_date", "flag_bad",
                      "pred_total_calls", "manual_total_calls", "rpc_total_calls", "total_notif", "total_notif_read"]


# ---------------------------------------------------------------- outcome reports


def _total_calls() -> Column:
    return F.col("pred_total_calls") + F.col("manual_total_calls")


def population_summary(features: DataFrame) -> DataFrame:
    """Long form (metric, grp, value): counts and mean efforts for good, bad and all cohort loans."""
    groups = {"good": F.col("flag_bad") == 0, "bad": F.col("flag_bad") == 1, "all": F.lit(True)}
    metrics = {
        "loans": lambda m: count_if(m).cast("double"),
        "avg_total_calls": lambda m: F.avg(F.when(m, _total_calls())),
        "avg_rpc_calls": lambda m: F.avg(F.when(m, F.col("rpc_total_calls"))),
        "avg_notif": lambda m: F.avg(F.when(m, F.col("total_notif"))),
        "pct_called": lambda m: pct(count_if(m & (_total_calls() > 0)), count_if(m)),
        "pct_read_any": lambda m: pct(count_if(m & (F.col("total_notif_read") > 0)), count_if(m)),
    }
    exprs = [fn(F.coalesce(cond, F.lit(False))).cast("double").alias(f"{metric}|{grp}")
             for metric, fn in metrics.items() for grp, cond in groups.items()]
    wide = features.agg(*exprs)
    long = wide.unpivot([], wide.columns, "key", "value")
    return long.select(F.split("key", r"\|")[0].alias("metric"), F.split("key", r"\|")[1].alias("grp"), "value")


INTENSITY_BANDS = {
    "calls": ([0, 10, 50, 100], ["0", "1-10", "11-50", "51-100", ">100"]),
    "reminders": ([0, 2, 5], ["0", "1-2", "3-5", ">5"]),
    "rpc": ([0, 5, 15], ["0", "1-5", "6-15", ">15"]),
}


def outcome_by_intensity(features: DataFrame) -> DataFrame:
    """Loans paid and delinquent per band of total calls, reminders and right-party contacts."""
    measured = {"calls": _total_calls(), "reminders": F.col("total_notif"), "rpc": F.col("rpc_total_calls")}
    labelled = features.where(F.col("flag_bad").isNotNull())
    bands = F.array(*[
        F.struct(F.lit(name).alias("measure"), band(measured[name], edges, labels).alias("band"))
        for name, (edges, labels) in INTENSITY_BANDS.items()
    ])
    long = labelled.select(F.explode(bands).alias("m"), "flag_bad").select("m.measure", "m.band", "flag_bad")
    agg = long.groupBy("measure", "band").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        count_if(F.col("flag_bad") == 0).alias("paid"),
        count_if(F.col("flag_bad") == 1).alias("delinquent"),
    )
    return agg.withColumn("payment_rate_pct", pct("paid", "loans", 2))


def _strategy(a: Column, b: Column) -> Column:
    return (F.when(a & b, F.lit("both")).when(a, F.lit("only_a")).when(b, F.lit("only_b")).otherwise(F.lit("neither")))


def outcome_by_strategy(features: DataFrame) -> DataFrame:
    """Payment rate for neither, one, the other or both of two treatments (loans, never customers)."""
    labelled = features.where(F.col("flag_bad").isNotNull())
    comparisons = F.array(
        F.struct(F.lit("calls_vs_reminders").alias("comparison"),
                 _strategy(_total_calls() > 0, F.col("total_notif") > 0).alias("strategy")),
        F.struct(F.lit("predictive_vs_manual").alias("comparison"),
                 _strategy(F.col("pred_total_calls") > 0, F.col("manual_total_calls") > 0).alias("strategy")),
    )
    long = labelled.select(F.explode(comparisons).alias("c"), "flag_bad").select("c.comparison", "c.strategy", "flag_bad")
    agg = long.groupBy("comparison", "strategy").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"), count_if(F.col("flag_bad") == 0).alias("paid")
    )
    return agg.withColumn("payment_rate_pct", pct("paid", "loans", 2))


def outcome_by_engagement(features: DataFrame) -> DataFrame:
    """Payment rate by reminder engagement: none sent, unread, partly read, fully read."""
    labelled = features.where(F.col("flag_bad").isNotNull())
    eng = (
        F.when(F.col("total_notif") == 0, F.lit("none_sent"))
        .when(F.col("total_notif_read") == 0, F.lit("unread"))
        .when(F.col("total_notif_read") == F.col("total_notif"), F.lit("fully_read"))
        .otherwise(F.lit("partly_read"))
    )
    agg = labelled.groupBy(eng.alias("engagement")).agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        count_if(F.col("flag_bad") == 0).alias("paid"),
        F.avg("total_notif").alias("avg_notif"),
    )
    return agg.withColumn("payment_rate_pct", pct("paid", "loans", 2)).select(
        "engagement", "loans", "paid", "payment_rate_pct", "avg_notif"
    )


def outcome_by_timing(features: DataFrame) -> DataFrame:
    """Loans first called before the due date versus only after it, by label, with mean offsets."""
    labelled = features.where(F.col("flag_bad").isNotNull())
    timing = (
        F.when(F.col("first_call_before_due").isNotNull(), F.lit("before_due"))
        .when(F.col("first_call_after_due").isNotNull(), F.lit("after_only"))
        .otherwise(F.lit("never_called"))
    )
    return labelled.groupBy(timing.alias("timing"), "flag_bad").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        F.avg("diff_first_before").alias("avg_diff_first_before"),
        F.avg("diff_first_after").alias("avg_diff_first_after"),
    )


def latest_loan_state(vintage: DataFrame) -> DataFrame:
    """Each loan's newest current vintage row: status and DPD as of the latest date."""
    cur = current_vintage(vintage, "loan_status", "dpd", "outstanding_balance", "plafond").select("deal_reference", "business_date", "loaded_at", "loan_status", "dpd",
                                          "outstanding_balance", "plafond")
    return top_row(cur, ["deal_reference"], [desc("business_date"), desc("loaded_at")])


def recovery_rate(features: DataFrame, vintage: DataFrame, cured_dpd: int = 3) -> DataFrame:
    """Share of first-payment defaulters cured by their latest row, per cohort month."""
    bad = features.where(F.col("flag_bad") == 1).select("deal_reference", "cohort_month", "plafond")
    state = latest_loan_state(vintage).select("deal_reference", "loan_status", "dpd")
    joined = bad.join(state, ["deal_reference"], "left")
    cured = F.coalesce((F.col("loan_status") == "CLOSED") | (F.col("dpd") <= cured_dpd), F.lit(False))
    agg = joined.groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("bad_loans"),
        count_if(cured).alias("recovered"),
        F.avg(F.when(cured, F.col("plafond")).cast("double")).alias("avg_plafond_recovered"),
        F.avg(F.when(~cured, F.col("plafond")).cast("double")).alias("avg_plafond_delinquent"),
    )
    return agg.select(
        "cohort_month", "bad_loans", "recovered", (F.col("bad_loans") - F.col("recovered")).alias("still_delinquent"),
        pct("recovered", "bad_loans", 2).alias("recovery_rate_pct"), "avg_plafond_recovered", "avg_plafond_delinquent",
    )


def treatment_comparison(features: DataFrame) -> DataFrame:
    """Call effort level and spread per risk band and label, never-called and followed-up shares."""
    labelled = features.where(F.col("flag_bad").isNotNull()).withColumn(
        "risk_band", risk_score_bands("ews_score")
    )
    calls = _total_calls()
    agg = labelled.groupBy("risk_band", "flag_bad").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        F.avg(calls.cast("double")).alias("mean_calls"),
        F.stddev_samp(calls.cast("double")).alias("sd_calls"),
        pct(count_if(calls == 0), F.count(F.lit(1))).alias("pct_never_called"),
        pct(count_if(F.col("first_call_after_due").isNotNull()), F.count(F.lit(1))).alias("pct_followed_up"),
    )
    spread = agg.groupBy("flag_bad").agg(F.max("mean_calls").alias("_hi"), F.min("mean_calls").alias("_lo"))
    return agg.join(spread, ["flag_bad"], "left").select(
        "risk_band", "flag_bad", "loans", "mean_calls", F.when(F.col("loans") >= 2, F.col("sd_calls")).alias("sd_calls"),
        "pct_never_called", "pct_followed_up", safe_ratio("_hi", "_lo").alias("effort_ratio"),
    )


def contact_outliers(summary: DataFrame, k: float = 2.0) -> DataFrame:
    """Loans whose attempts fall outside mean +/- k sample deviations of all called loans."""
    stats = summary.agg(F.avg(F.col("attempts").cast("double")).alias("mean_attempts"),
                        F.stddev_samp(F.col("attempts").cast("double")).alias("sd_attempts"))
    joined = summary.select("deal_reference", "attempts").crossJoin(F.broadcast(stats))
    hi = F.col("mean_attempts") + F.lit(k) * F.col("sd_attempts")
    lo = F.col("mean_attempts") - F.lit(k) * F.col("sd_attempts")
    direction = F.when(F.col("attempts") > hi, F.lit("high")).when(F.col("attempts") < lo, F.lit("low"))
    return joined.withColumn("direction", direction).where(F.col("direction").isNotNull()).select(
        "deal_reference", "attempts", "mean_attempts", "sd_attempts", "direction"
    )


def collector_ranking(detail: DataFrame, min_calls: int = 100) -> DataFrame:
    """Collectors with at least ``min_calls`` after-due calls, ranked by pickup rate."""
    after = detail.where((F.col("days_from_due") >= 0) & F.col("collector").isNotNull())
    pickup = F.col("status_category").isin(*PICKUP_GROUPS)
    per_loan = after.groupBy("collector", "deal_reference").agg(
        F.count(F.lit(1)).alias("_n"), count_if(pickup).alias("_p")
    )
    agg = per_loan.groupBy("collector").agg(
        F.sum("_n").cast("bigint").alias("total_calls"),
        F.count(F.lit(1)).cast("bigint").alias("loans_handled"),
        F.sum("_p").cast("bigint").alias("pickups"),
    ).where(F.col("total_calls") >= min_calls)
    rate = agg.withColumn("pickup_rate_pct", pct("pickups", "total_calls", 2))
    # Rates have two decimals, so at most 10,001 of them are ranked, however many collectors there are.
    ranks = rate.select("pickup_rate_pct").distinct().withColumn(
        "rank_pickup", F.row_number().over(Window.orderBy(F.col("pickup_rate_pct").desc())).cast("bigint")
    )
    return rate.join(F.broadcast(ranks), ["pickup_rate_pct"]).select(*rate.columns, "rank_pickup")


# Call limit of each priority tier.
CALL_LIMITS = {"P0": 15, "P1": 10, "P2": 5, "P3": 0}
LARGE_DEBT, SMALL_DEBT = 20_000_000, 5_000_000
# Risk groups from safest to riskiest; of equally new ones the riskiest counts.
RISK_GROUPS = ["LOW", "MEDIUM", "HIGH"]


def collection_call_plan(vintage: DataFrame, clean: DataFrame, lists: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per borrower with overdue loans: debt, calls so far, priority tier and calls left.

    Calls are reduced to one row per loan before they meet the loans, so a much-called loan costs one row.
    """
    until = vintage.where(F.col("business_date") <= F.lit(as_of))
    last = until.agg(F.max("business_date").alias("business_date"))
    overdue = current_vintage(until.join(F.broadcast(last), ["business_date"]), "lfs_customer_id", "loan_status", "dpd", "plafond").where(
        (F.col("loan_status") == "ACTIVE") & (F.col("dpd") > 0))
    refused = F.coalesce(F.upper(F.trim("status")).isin("INVALID NUMBER", "REFUSE TO PAY"), F.lit(False))
    called = clean.where(F.col("call_day") <= F.lit(as_of)).groupBy("deal_reference").agg(
        F.count(F.lit(1)).alias("_calls"), F.max(F.col("status_category").isin(*PICKUP_GROUPS)).alias("_reached"),
        F.max(F.struct("call_day", refused.alias("refused"))).alias("_last"))
    debts = overdue.join(called, ["deal_reference"], "left").groupBy("lfs_customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("overdue_loans"), F.sum("plafond").alias("amount"), F.max("dpd").cast("bigint").alias("worst_dpd"),
        F.coalesce(F.sum("_calls"), F.lit(0)).cast("bigint").alias("calls"), F.coalesce(F.max("_reached"), F.lit(False)).alias("reached"),
        F.max("_last").alias("_last"))

    rank = F.array_position(F.array(*[F.lit(g) for g in RISK_GROUPS]), F.col("risk_group"))
    newest = lists.where(F.col("risk_group").isNotNull() & (F.col("business_date") <= F.lit(as_of))).groupBy("customer_id").agg(
        F.max(F.struct("business_date", rank.alias("rank"), "risk_group")).alias("_risk"))
    links = person_links(customers)
    persons = newest.join(links, ["customer_id"]).groupBy("id_number").agg(F.max("_risk").alias("_risk"))
    risks = links.join(persons, ["id_number"]).groupBy(F.col("customer_id").alias("lfs_customer_id")).agg(F.max("_risk").alias("_risk"))

    amount, risk = F.col("amount"), F.col("risk_group")
    tier = (
        F.when(F.col("_last.refused"), "P3").when((amount > LARGE_DEBT) & F.col("reached") & (risk == "HIGH"), "P0")
        .when((amount < SMALL_DEBT) & (F.col("calls") > 0) & ~F.col("reached") & (risk == "LOW"), "P2").otherwise("P1")
    )
    limit = F.create_map(*[F.lit(x) for pair in CALL_LIMITS.items() for x in pair])[F.col("tier")]
    return debts.join(risks, ["lfs_customer_id"], "left").withColumn("risk_group", F.coalesce("_risk.risk_group", F.lit("MEDIUM"))).withColumn("tier", tier).select(
        "lfs_customer_id", "overdue_loans", "amount", "worst_dpd", "calls", "reached", "risk_group", "tier",
        F.greatest(limit - F.col("calls"), F.lit(0)).cast("bigint").alias("calls_left"))


def build_collection_call_plan(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return write_stage(spark, "collection_call_plan", collection_call_plan(d.vintage, stages.clean_calls(spark, root), d.lists, d.customers))


LOAN_SIZE_EDGES = [500_000, 1_000_000]
LOAN_SIZE_LABELS = ["Small (<=500K)", "Medium (500K-1M)", "Large (>1M)"]


def collection_cost_benefit(features: DataFrame, detail: DataFrame, call_cost: float = 5000.0,
                            recovery_share: float = 0.3) -> DataFrame:
    """Per loan-size bucket of delinquent called loans: calls and pickups after due, cost and net value."""
    after = detail.where(F.col("days_from_due") >= 0).groupBy("deal_reference").agg(
        F.count(F.lit(1)).alias("_calls"), count_if(F.col("status_category").isin(*PICKUP_GROUPS)).alias("_pickups")
    )
    loans = features.where(F.col("flag_bad") == 1).select("deal_reference", "plafond").join(after, ["deal_reference"], "inner")
    agg = loans.groupBy(band("plafond", LOAN_SIZE_EDGES, LOAN_SIZE_LABELS).alias("loan_size_bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        F.avg(F.col("_calls").cast("double")).alias("avg_calls_after_due"),
        F.avg(F.col("_pickups").cast("double")).alias("avg_pickups_after_due"),
        F.avg(F.col("plafond").cast("double")).alias("avg_plafond"),
    )
    return agg.withColumn("cost", F.col("avg_calls_after_due") * F.lit(call_cost)).withColumn(
        "expected_recovery", F.col("avg_plafond") * F.lit(recovery_share)
    ).withColumn("net_value", F.col("expected_recovery") - F.col("cost"))


def calls_around_closure(vintage: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct call days before and after each closed loan's closing date."""
    closed = top_row(
        current_vintage(vintage, "loan_status", "closed_date").where((F.col("loan_status") == "CLOSED") & F.col("closed_date").isNotNull())
        .select("deal_reference", "business_date", "closed_date"),
        ["deal_reference"], [asc("business_date")],
    ).select("deal_reference", "closed_date")
    days = clean.where(F.col("call_day").isNotNull()).select("deal_reference", "call_day").distinct()
    per_loan = days.join(closed, ["deal_reference"], "inner").groupBy("deal_reference").agg(
        count_if(F.col("call_day") < F.col("closed_date")).alias("call_days_before"),
        count_if(F.col("call_day") > F.col("closed_date")).alias("call_days_after"),
    )
    out = closed.join(per_loan, ["deal_reference"], "left")
    return out.select("deal_reference", "closed_date",
                      F.coalesce("call_days_before", F.lit(0)).cast("bigint").alias("call_days_before"),
                      F.coalesce("call_days_after", F.lit(0)).cast("bigint").alias("call_days_after"))


# ---------------------------------------------------------------- table-folder entry points


def _cohort(d: LendingData) -> DataFrame:
    return collection_cohort(d.vintage, d.customers, d.lists)


def _features(d: LendingData) -> DataFrame:
    return collection_feature_table(_cohort(d), d.vintage, stages.clean_calls(spark, root), d.notifications)


def build_collection_cohort(spark: SparkSession, root: str) -> DataFrame:
    return write_stage(spark, "collection_cohort", stages.collection_cohort(spark, root))


def build_first_payment_label(spark: SparkSession, root: str) -> DataFrame:
    return first_payment_label(LendingData(spark, root).vintage)


def build_call_detail_clean(spark: SparkSession, root: str) -> DataFrame:
    return stages.clean_calls(spark, root).select(*CLEAN_COLUMNS)


def build_call_detail(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return stages.call_detail(spark, root)


def build_call_summary(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return call_summary(stages.call_detail(spark, root))


def build_call_timing_features(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    cohort = stages.collection_cohort(spark, root)
    return call_timing_features(cohort, cohort_calls(cohort, stages.clean_calls(spark, root)))


def build_reminder_features(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return reminder_features(stages.collection_cohort(spark, root), d.notifications)


def build_call_segment_features(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    cohort = stages.collection_cohort(spark, root)
    return call_segment_features(cohort, cohort_calls(cohort, stages.clean_calls(spark, root)))


def build_collection_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return write_stage(spark, "collection_features", stages.collection_features(spark, root))


def build_population_summary(spark: SparkSession, root: str) -> DataFrame:
    return population_summary(stages.collection_features(spark, root))


def build_outcome_by_intensity(spark: SparkSession, root: str) -> DataFrame:
    return outcome_by_intensity(stages.collection_features(spark, root))


def build_outcome_by_strategy(spark: SparkSession, root: str) -> DataFrame:
    return outcome_by_strategy(stages.collection_features(spark, root))


def build_outcome_by_engagement(spark: SparkSession, root: str) -> DataFrame:
    return outcome_by_engagement(stages.collection_features(spark, root))


def build_outcome_by_timing(spark: SparkSession, root: str) -> DataFrame:
    return outcome_by_timing(stages.collection_features(spark, root))


def build_recovery_rate(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return recovery_rate(stages.collection_features(spark, root), d.vintage)


def build_treatment_comparison(spark: SparkSession, root: str) -> DataFrame:
    return treatment_comparison(stages.collection_features(spark, root))


def build_contact_outliers(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return contact_outliers(call_summary(stages.call_detail(spark, root)))


def build_collector_ranking(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return collector_ranking(stages.call_detail(spark, root))


def build_collection_cost_benefit(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return collection_cost_benefit(stages.collection_features(spark, root), stages.call_detail(spark, root))


def build_calls_around_closure(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return calls_around_closure(d.vintage, stages.clean_calls(spark, root))


def collection_model_refresh(spark: SparkSession, root: str, store: StageStore | None = None) -> DataFrame:
    """Run the collection study: cohort and feature table written, reports written, a tree fitted and saved."""
    from .models import save_model, train_decision_tree_model

    d = LendingData(spark, root)
    store = store or StageStore(spark)
    # Cohort and feature table are stored stages, written once per input version.
    cohort = stages.collection_cohort(spark, root)
    features = stages.collection_features(spark, root)
    per_loan = features.groupBy("deal_reference").count().where(F.col("count") != 1).limit(1).collect()
    cohort_loans, feature_loans = cohort.count(), features.count()
    if per_loan or cohort_loans != feature_loans:
        raise AssertionError("collection feature table must hold exactly one row per cohort loan")
    store.export_csv("collection_features_csv", features)
    store.replace("collection_outcome_by_intensity", outcome_by_intensity(features))
    store.replace("collection_outcome_by_strategy", outcome_by_strategy(features))
    store.replace("collection_outcome_by_engagement", outcome_by_engagement(features))
    store.replace("collection_outcome_by_timing", outcome_by_timing(features))
    store.replace("collection_recovery_rate", recovery_rate(features, d.vintage))
    store.replace("collection_population_summary", population_summary(features))
    model, _ = train_decision_tree_model(features)
    if model is not None:
        save_model(store, "collection_tree_model", model)
    return features.select("deal_reference", "lfs_customer_id", "cohort_month", "due_date", "flag_bad", "pred_total_calls", "manual_total_calls", "rpc_total_calls", "total_notif",
                           "total_notif_read")


def build_collection_model_refresh(spark: SparkSession, root: str) -> DataFrame:
    return collection_model_refresh(spark, root)
