"""Daily monitoring of collection activity: calls and push reminders in one schema.

Calls come from the cleaned vendor log, reminders from the notification
table (their loan taken from the deep link).  Distinct collectors and loans
are counted from (key, entity) aggregates joined back to the main aggregate,
so the monitor never expands its input rows for distinct counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_date, utc_hour
from ..functions.numbers import count_if, pct
from ..functions.text import loan_id_from_link
from ..sources.tables import LendingData
from . import stages
from .collections import PICKUP_GROUPS
from .common import write_stage

MONITOR_KEYS = ["activity_date", "activity_type", "status", "is_dpd", "channel", "category"]
# Reminders are sent by the bank's clock, UTC+7.
LOCAL_OFFSET_HOURS = 7
BUSINESS_HOURS = (8, 20)


def activity_rows(clean: DataFrame, notifications: DataFrame) -> DataFrame:
    """Calls and reminders as one stream of activity rows with contact flags."""
    c = clean.where(F.col("deal_reference").isNotNull() & F.col("call_day").isNotNull())
    cat = F.col("status_category")
    call_rows = c.select(
        F.col("call_day").alias("activity_date"), F.lit("Collection_Call").alias("activity_type"),
        F.upper(F.trim("status")).alias("status"), (F.col("dpd") > 0).alias("is_dpd"), "channel",
        cat.alias("category"), "deal_reference", "collector",
        (cat != "data_information").alias("active"), cat.isin(*PICKUP_GROUPS).alias("answered"),
        F.col("is_rpc").alias("rpc"), F.col("is_tpc").alias("tpc"), F.col("is_ptp").alias("ptp"),
        F.date_format("call_ts", "HH:mm:ss").alias("_time"),
    )
    status = F.col("notification_status")
    read = status == "READ"
    note_rows = notifications.select(
        utc_date("notification_created_at").alias("activity_date"), F.lit("Push_Notification").alias("activity_type"),
        status.alias("status"), F.col("notification_code").startswith("OVERDUE").alias("is_dpd"),
        F.lit("push").alias("channel"), F.lower(status).alias("category"),
        loan_id_from_link("deep_link").alias("deal_reference"), F.lit(None).cast("string").alias("collector"),
        (status != "FAILED").alias("active"), read.alias("answered"), read.alias("rpc"), F.lit(False).alias("tpc"),
        F.lit(False).alias("ptp"),
        F.date_format(F.from_utc_timestamp("notification_created_at", "UTC"), "HH:mm:ss").alias("_time"),
    ).where(F.col("deal_reference").isNotNull())
    return call_rows.unionByName(note_rows)


def activity_monitor(clean: DataFrame, notifications: DataFrame) -> DataFrame:
    """Per day, type, status, DPD flag, channel and category: volume, collectors, loans and flag sums."""
    rows = activity_rows(clean, notifications)
    main = rows.groupBy(*MONITOR_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("activity_count"),
        count_if(F.col("active")).alias("active_calls"), count_if(F.col("answered")).alias("answered_calls"),
        count_if(F.col("rpc")).alias("rpc_calls"), count_if(F.col("tpc")).alias("tpc_calls"),
        count_if(F.col("ptp")).alias("ptp_calls"), F.min("_time").alias("min_time"), F.max("_time").alias("max_time"),
    )
    collectors = rows.where(F.col("collector").isNotNull()).groupBy(*MONITOR_KEYS, "collector").agg(
        F.lit(1).alias("_x")).groupBy(*MONITOR_KEYS).agg(F.count(F.lit(1)).cast("bigint").alias("collectors"))
    loans = rows.groupBy(*MONITOR_KEYS, "deal_reference").agg(F.lit(1).alias("_x")).groupBy(*MONITOR_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"))
    on = [main[k].eqNullSafe(collectors[k]) for k in MONITOR_KEYS]
    joined = main.join(collectors, on, "left").select(main["*"], collectors["collectors"])
    on2 = [joined[k].eqNullSafe(loans[k]) for k in MONITOR_KEYS]
    out = joined.join(loans, on2, "left").select(joined["*"], loans["loans"])
    return out.select(*MONITOR_KEYS, "activity_count", F.coalesce("collectors", F.lit(0)).cast("bigint").alias("collectors"),
                      "loans", "active_calls", "answered_calls", "rpc_calls", "tpc_calls", "ptp_calls", "min_time",
                      "max_time", F.date_format("activity_date", "EEEE").alias("day_of_week"))


def activity_health(monitor: DataFrame, floor: int = 10) -> DataFrame:
    """Per day of the full calendar and activity type: volume, and no-activity or low-volume alerts."""
    daily = monitor.groupBy(F.col("activity_date").alias("day"), "activity_type").agg(
        F.sum("activity_count").cast("bigint").alias("volume")
    )
    span = monitor.agg(F.min("activity_date").alias("_lo"), F.max("activity_date").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    types = monitor.select("activity_type").distinct()
    grid = days.crossJoin(F.broadcast(types))
    out = grid.join(daily, ["day", "activity_type"], "left").withColumn("volume", F.coalesce("volume", F.lit(0)).cast("bigint"))
    alert = F.when(F.col("volume") == 0, F.lit("no_activity")).when(F.col("volume") < floor, F.lit("low_volume"))
    return out.withColumn("alert", alert)


def activity_by_hour(clean: DataFrame, notifications: DataFrame) -> DataFrame:
    """Reminder read rate by local send hour and call answer rate by call hour, with a business-hours flag."""
    notes = notifications.select(F.lit("Push_Notification").alias("activity_type"),
                                 utc_hour("notification_created_at", LOCAL_OFFSET_HOURS).alias("hour"),
                                 (F.col("notification_status") == "READ").alias("_pos"))
    c = clean.where(F.col("call_ts").isNotNull()).select(
        F.lit("Collection_Call").alias("activity_type"), F.hour("call_ts").cast("bigint").alias("hour"),
        F.col("status_category").isin(*PICKUP_GROUPS).alias("_pos"),
    )
    agg = notes.unionByName(c).groupBy("activity_type", "hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"), count_if(F.col("_pos")).alias("positives")
    )
    lo, hi = BUSINESS_HOURS
    return agg.select(
        "activity_type", "hour", "events", "positives", pct("positives", "events", 2).alias("rate_pct"),
        ((F.col("hour") >= lo) & (F.col("hour") < hi)).alias("business_hour"),
        pct("events", F.sum("events").over(Window.partitionBy("activity_type"))).alias("share_of_type_pct"),
    )


def build_activity_monitor(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return write_stage(spark, "activity_monitor", activity_monitor(stages.clean_calls(spark, root), d.notifications))


def build_activity_health(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return activity_health(activity_monitor(stages.clean_calls(spark, root), d.notifications))


def build_activity_by_hour(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return activity_by_hour(stages.clean_calls(spark, root), d.notifications)
