"""Customer journeys and marketing notifications around loan offers.

An offer's window runs from its creation to its agreement (or its expiry when
it was never agreed).  App events and campaign messages of the offer's
customer inside that window are the journey.  Events meet offers through an
equi-join on customer_id and week; the app-event table is the largest and one test
account holds about a tenth of it, so the weeks spread that customer over many
tasks, and every per-offer result is an aggregate (combined map-side) rather
than a window over a customer's events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import day_diff, month_label, month_start, utc_date
from ..functions.numbers import count_if, pct
from ..functions.text import like_any
from ..operators.relational import desc, top_row
from ..operators.temporal import interval_join, last_before
from ..sources.store import StageStore, input_fingerprint
from ..sources.tables import LendingData
from . import stages

# App event names of each journey stage, in funnel order.
STAGES = [
    ("entry", ["Loan Banner Viewed"]),
    ("loan_hub", ["Loan Offer Viewed"]),
    ("landing", ["Limit Simulation Used"]),
    ("drawdown", ["Loan Form Started"]),
    ("confirmation", ["Loan Confirmation Viewed"]),
    ("pii", ["KYC Selfie Submitted"]),
    ("agreement", ["Loan Agreement Viewed", "Loan Agreement Signed"]),
]
STAGE_NAMES = [s for s, _ in STAGES]
OTHER_STAGE = "other"
CHANNELS = ["push", "inapp", "email", "sms", "whatsapp"]

OFFER_CURRENT_COLUMNS = [
    "loan_offer_id", "customer_id", "offer_status", "product_code", "risk_bracket", "created_at", "updated_at",
    "expires_at", "agreement_agreed_at", "event_time", "last_seen_date",
]


def stage_name(event_name: str | Column = "event_name") -> Column:
    e = F.col(event_name) if isinstance(event_name, str) else event_name
    expr = None
    for stage, names in STAGES:
        cond = e.isin(*names)
        expr = F.when(cond, F.lit(stage)) if expr is None else expr.when(cond, F.lit(stage))
    return expr.otherwise(F.lit(OTHER_STAGE))


# ---------------------------------------------------------------- current offers (merge)


def _latest_versions(rows: DataFrame) -> DataFrame:
    """Newest version per offer (greatest event_time, then business_date), deleted versions included."""
    versions = rows.distinct().withColumn("last_seen_date", F.col("business_date"))
    picked = top_row(versions.select(*OFFER_CURRENT_COLUMNS, "is_deleted"), ["loan_offer_id"],
                     [desc("event_time"), desc("last_seen_date")])
    return picked


def offer_current(offers: DataFrame) -> DataFrame:
    """Current state of every offer: its newest version, with offers whose newest version is deleted removed."""
    return _latest_versions(offers).where(~F.coalesce(F.col("is_deleted"), F.lit(False))).select(*OFFER_CURRENT_COLUMNS)


def merge_offer_versions(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of offer versions into the stored state (tombstones kept so later merges stay correct).

    The merge keeps, per offer, the newest of the stored winner and the batch's
    versions; it is associative and idempotent, so batch-by-batch merging
    equals one run over all rows and a repeated batch changes nothing.
    """
    incoming = _latest_versions(batch)
    if stored is None:
        return incoming
    both = stored.select(*incoming.columns).unionByName(incoming)
    return top_row(both, ["loan_offer_id"], [desc("event_time"), desc("last_seen_date")])


def offer_current_upsert(spark: SparkSession, offers: DataFrame, table: str, store: StageStore | None = None,
                         up_to: dt.date | None = None) -> DataFrame:
    """Upsert offer versions into stored table ``table`` and return the current (non-deleted) offers.

    All versions are read, because an offer can arrive late under an older
    business_date; merging a version again changes nothing.  The new state is written as a new table version and becomes current only once it
    is complete, so a stop mid-merge loses nothing and a rerun repeats nothing.
    """
    store = store or StageStore(spark)
    stored = store.read(table) if store.exists(table) else None
    batch = offers if up_to is None else offers.where(F.col("business_date") <= F.lit(up_to))
    merged = store.replace(table, merge_offer_versions(stored, batch))
    return merged.where(~F.coalesce(F.col("is_deleted"), F.lit(False))).select(*OFFER_CURRENT_COLUMNS)


def offer_windows(current: DataFrame) -> DataFrame:
    """Current offers with their window end: agreement time, or expiry when not agreed."""
    return current.withColumn("window_end", F.coalesce("agreement_agreed_at", "expires_at"))


# ---------------------------------------------------------------- journey stages


def journey_stage_events(current: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct app events of each offer's customer inside its window (both ends), with their stage."""
    offers = offer_windows(current).where(F.col("customer_id").isNotNull()).select(
        "loan_offer_id", "customer_id", "created_at", "window_end"
    )
    event_cols = ["event_time", "customer_id", "event_name", "session_id", "device_platform", "event_props",
                  "ingested_at"]
    ev = events.select(*event_cols).where(F.col("customer_id").isNotNull())
    joined = interval_join(ev, offers, "customer_id", "event_time", "created_at", "window_end", once=["loan_offer_id", *event_cols])
    return joined.select("loan_offer_id", "customer_id", "event_time", "event_name", "session_id",
                         stage_name().alias("stage_name"))


def journey_stage_features(current: DataFrame, staged: DataFrame) -> DataFrame:
    """Per offer: events and latest time per stage, and day gaps to agreement (offers without events kept)."""
    aggs = []
    for s in STAGE_NAMES:
        aggs.append(count_if(F.col("stage_name") == s).alias(f"total_{s}"))
        aggs.append(F.max(F.when(F.col("stage_name") == s, F.col("event_time"))).alias(f"latest_{s}_ts"))
    per_offer = staged.groupBy("loan_offer_id").agg(*aggs)
    base = current.select("loan_offer_id", "customer_id", "created_at", "agreement_agreed_at")
    out = base.join(per_offer, ["loan_offer_id"], "left")
    agreed = utc_date("agreement_agreed_at")
    return out.select(
        "loan_offer_id", "customer_id", "created_at", "agreement_agreed_at",
        *[F.coalesce(F.col(f"total_{s}"), F.lit(0)).cast("bigint").alias(f"total_{s}") for s in STAGE_NAMES],
        *[F.col(f"latest_{s}_ts") for s in STAGE_NAMES],
        day_diff(agreed, utc_date("created_at")).alias("days_created_to_agreement"),
        *[day_diff(agreed, utc_date(f"latest_{s}_ts")).alias(f"days_{s}_to_agreement") for s in STAGE_NAMES],
    )


def journey_stage_mix(staged: DataFrame) -> DataFrame:
    """Per customer: percentage of in-window events in each stage (an event counts once per customer)."""
    events = staged.select("customer_id", "event_time", "event_name", "session_id", "stage_name").distinct()
    all_stages = STAGE_NAMES + [OTHER_STAGE]
    agg = events.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        *[count_if(F.col("stage_name") == s).alias(f"_n_{s}") for s in all_stages],
    )
    return agg.select("customer_id", "events", *[pct(f"_n_{s}", "events").alias(f"pct_{s}") for s in all_stages])


def journey_dropoff(current: DataFrame, staged: DataFrame) -> DataFrame:
    """Per offer month and stage: customers reaching it, loss from the previous stage and share of entry."""
    created = current.select("loan_offer_id", month_label(utc_date("created_at")).alias("offer_month"))
    months = created.select("offer_month").distinct()
    stage_rows = [F.struct(F.lit(i + 1).cast("bigint").alias("stage_order"), F.lit(s).alias("stage"))
                  for i, s in enumerate(STAGE_NAMES)]
    grid = months.select("offer_month", F.explode(F.array(*stage_rows)).alias("s")).select("offer_month", "s.*")
    reached = (
        staged.where(F.col("stage_name") != OTHER_STAGE)
        .join(created, ["loan_offer_id"], "inner")
        .select("offer_month", F.col("stage_name").alias("stage"), "customer_id")
        .distinct()
        .groupBy("offer_month", "stage")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers_reaching"))
    )
    out = grid.join(reached, ["offer_month", "stage"], "left").withColumn(
        "customers_reaching", F.coalesce("customers_reaching", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("offer_month").orderBy("stage_order")
    entry = F.first("customers_reaching").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return out.select(
        "offer_month", "stage_order", "stage", "customers_reaching",
        (F.lag("customers_reaching").over(w) - F.col("customers_reaching")).alias("loss_from_prev"),
        pct(F.col("customers_reaching"), entry).alias("pct_of_entry"),
    )


# ---------------------------------------------------------------- notifications


def notification_normalize(messages: DataFrame, keep_view: bool = False) -> DataFrame:
    """Campaign messages as (customer, channel, Sent/Click, time) events; chat reads count as clicks."""
    rows = messages.distinct().withColumn("channel", F.lower(F.trim("channel"))).where(
        F.col("event_name").isin("Notification Sent", "Notification Clicked", "Notification Viewed")
    )
    view_type = "View" if keep_view else "Sent"
    mapped = (
        F.when(F.col("event_name") == "Notification Sent", F.lit("Sent"))
        .when(F.col("event_name") == "Notification Clicked", F.lit("Click"))
        .otherwise(F.lit(view_type))
    )
    chat = F.col("channel") == "whatsapp"
    events = F.when(
        chat,
        F.array_compact(F.array(
            F.struct(F.lit("Sent").alias("event_type"), F.col("event_ts").alias("event_ts")),
            F.when(F.col("read_at").isNotNull(), F.struct(F.lit("Click").alias("event_type"), F.col("read_at").alias("event_ts"))),
        )),
    ).otherwise(F.array(F.struct(mapped.alias("event_type"), F.col("event_ts").alias("event_ts"))))
    return rows.select("customer_id", "channel", F.explode(events).alias("e"), "campaign_name").select(
        "customer_id", "channel", "e.event_type", "e.event_ts", "campaign_name"
    )


def _offer_messages(current: DataFrame, normalized: DataFrame) -> DataFrame:
    offers = offer_windows(current).where(F.col("customer_id").isNotNull()).select(
        "loan_offer_id", "customer_id", "created_at", "window_end"
    )
    return interval_join(normalized, offers, "customer_id", "event_ts", "created_at", "window_end").where(
        (F.col("event_ts") > F.col("created_at")) & (F.col("event_ts") < F.col("window_end"))
    )


def notification_channel_features(current: DataFrame, normalized: DataFrame) -> DataFrame:
    """Per offer and channel: Sent and Click counts and first and last message dates strictly inside the window."""
    inside = _offer_messages(current, normalized)
    aggs = []
    for ch in CHANNELS:
        on = F.col("channel") == ch
        aggs += [
            count_if(on & (F.col("event_type") == "Sent")).alias(f"{ch}_sent"),
            count_if(on & (F.col("event_type") == "Click")).alias(f"{ch}_click"),
            F.min(F.when(on, utc_date("event_ts"))).alias(f"{ch}_first_date"),
            F.max(F.when(on, utc_date("event_ts"))).alias(f"{ch}_last_date"),
        ]
    per_offer = inside.groupBy("loan_offer_id").agg(*aggs)
    out = current.select("loan_offer_id", "customer_id").join(per_offer, ["loan_offer_id"], "left")
    cols = []
    for ch in CHANNELS:
        cols += [F.coalesce(F.col(f"{ch}_sent"), F.lit(0)).cast("bigint").alias(f"{ch}_sent"),
                 F.coalesce(F.col(f"{ch}_click"), F.lit(0)).cast("bigint").alias(f"{ch}_click"),
                 F.col(f"{ch}_first_date"), F.col(f"{ch}_last_date")]
    return out.select("loan_offer_id", "customer_id", *cols)


def channel_engagement(channel_features: DataFrame) -> DataFrame:
    """Per channel: offers reached, messages, clicks, click-through rate and channels used per reached offer."""
    used = sum((F.when((F.col(f"{c}_sent") + F.col(f"{c}_click")) > 0, 1).otherwise(0) for c in CHANNELS), F.lit(0))
    long = channel_features.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(f"{c}_sent").alias("sent"),
                                     F.col(f"{c}_click").alias("click")) for c in CHANNELS])).alias("x"),
        used.alias("_used"),
    ).select("x.*", "_used")
    reached = (F.col("sent") + F.col("click")) > 0
    agg = long.groupBy("channel").agg(
        count_if(reached).alias("offers_reached"),
        F.sum("sent").cast("bigint").alias("sent"),
        F.sum("click").cast("bigint").alias("clicks"),
        F.avg(F.when(reached, F.col("_used").cast("double"))).alias("avg_channels_used"),
    )
    return agg.withColumn("ctr_pct", pct("clicks", "sent", 2)).select(
        "channel", "offers_reached", "sent", "clicks", "ctr_pct", "avg_channels_used"
    )


def notification_timeline(current: DataFrame, normalized: DataFrame, days_before: int = 30) -> DataFrame:
    """Messages from 30 days before each offer onward, placed on the offer timeline."""
    offers = offer_windows(current).where(F.col("customer_id").isNotNull()).select(
        "loan_offer_id", "customer_id", "created_at", "window_end", "agreement_agreed_at",
        (F.col("created_at") - F.make_dt_interval(F.lit(days_before))).alias("_from"),
    )
    # Open spans reach to the newest message, so months cut them into fewer pieces than weeks.
    pairs = interval_join(normalized, offers, "customer_id", "event_ts", "_from", None, slice_days=30).withColumn("days_from_offer", day_diff(utc_date("event_ts"), utc_date("created_at")))
    offsets = pairs.groupBy("loan_offer_id").agg(
        F.min("days_from_offer").alias("first_offset"), F.max("days_from_offer").alias("last_offset")
    )
    return pairs.join(offsets, ["loan_offer_id"], "inner").select(
        "loan_offer_id", "customer_id", "channel", "event_type", "event_ts", "days_from_offer",
        F.coalesce((F.col("event_ts") > F.col("created_at")) & (F.col("event_ts") < F.col("window_end")),
                   F.lit(False)).alias("in_window"),
        F.coalesce(F.col("agreement_agreed_at").isNotNull() & (F.col("event_ts") > F.col("agreement_agreed_at")),
                   F.lit(False)).alias("after_conversion"),
        "first_offset", "last_offset",
    )


DEFAULT_CAMPAIGN_PATTERNS = ["DL\\_%carryover%", "DL\\_%last\\_chance%"]


def channel_summary(normalized: DataFrame, patterns: Sequence[str] = DEFAULT_CAMPAIGN_PATTERNS) -> DataFrame:
    """For campaigns matching LIKE patterns: per channel first and last date, volume, sent, clicks and customers."""
    hits = normalized.where(like_any("campaign_name", patterns))
    per_customer = hits.groupBy("channel", "customer_id").agg(
        F.min(utc_date("event_ts")).alias("_first"), F.max(utc_date("event_ts")).alias("_last"),
        F.count(F.lit(1)).alias("_n"), count_if(F.col("event_type") == "Sent").alias("_s"),
        count_if(F.col("event_type") == "Click").alias("_c"),
    )
    return per_customer.groupBy("channel").agg(
        F.min("_first").alias("first_date"), F.max("_last").alias("last_date"),
        F.sum("_n").cast("bigint").alias("messages"), F.sum("_s").cast("bigint").alias("sent"),
        F.sum("_c").cast("bigint").alias("clicks"),
        F.count(F.col("customer_id")).cast("bigint").alias("customers"),
    )


def journey_with_notifications(current: DataFrame, stage_features: DataFrame, channel_features: DataFrame) -> DataFrame:
    """One row per offered customer: stage and channel features of their newest offer."""
    newest = top_row(current.where(F.col("customer_id").isNotNull()).select("customer_id", "loan_offer_id", "created_at"),
                     ["customer_id"], [desc("created_at"), desc("loan_offer_id")])
    st = stage_features.select("loan_offer_id", *[f"total_{s}" for s in STAGE_NAMES], "days_created_to_agreement")
    ch = channel_features.select("loan_offer_id", *[c for ch_ in CHANNELS for c in (f"{ch_}_sent", f"{ch_}_click")])
    return newest.drop("created_at").join(st, ["loan_offer_id"], "left").join(ch, ["loan_offer_id"], "left").select(
        "customer_id", "loan_offer_id", *[f"total_{s}" for s in STAGE_NAMES], "days_created_to_agreement",
        *[c for ch_ in CHANNELS for c in (f"{ch_}_sent", f"{ch_}_click")],
    )


def last_touch_latency(current: DataFrame, normalized: DataFrame) -> DataFrame:
    """For every agreed offer: the last message at or before agreement, its channel and the days to agreement; null without a message or customer."""
    agreed = current.where(F.col("agreement_agreed_at").isNotNull()).select(
        "loan_offer_id", "customer_id", "created_at", "agreement_agreed_at"
    )
    messages = normalized.select("customer_id", "channel", "event_type", "event_ts")
    out = last_before(agreed, messages, "customer_id", "agreement_agreed_at", "event_ts", ["channel", "event_type"]).withColumns(
        {"last_touch_ts": F.col("last.event_ts"), "last_channel": F.col("last.channel")})
    source = F.when(month_start(utc_date("agreement_agreed_at")) > month_start(utc_date("created_at")),
                    F.lit("carry over")).otherwise(F.lit("new"))
    return out.select("loan_offer_id", "customer_id", source.alias("source"), "last_touch_ts", "last_channel",
                      day_diff(utc_date("agreement_agreed_at"), utc_date("last_touch_ts")).alias("latency_days"))


def rolling_activity(events: DataFrame) -> DataFrame:
    """Per customer and month: events in the month, trailing two and three months, and ever."""
    monthly = events.distinct().where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", month_start(utc_date("event_time")).alias("month")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("events_m0"))
    idx = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("customer_id").orderBy(idx)
    return monthly.select(
        "customer_id", "month", "events_m0",
        F.sum("events_m0").over(w.rangeBetween(-1, 0)).cast("bigint").alias("events_m1"),
        F.sum("events_m0").over(w.rangeBetween(-2, 0)).cast("bigint").alias("events_m2"),
        F.sum("events_m0").over(w.rangeBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("events_ever"),
    )


# Property keys flattened from app events: key, value member, output type.
EVENT_PROPERTY_KEYS = [
    ("screen", "string_value"),
    ("ab_group", "string_value"),
    ("campaign", "string_value"),
    ("amount", "int_value"),
    ("tenor", "int_value"),
    ("latency_ms", "double_value"),
    ("is_first_time", "bool_value"),
]


def event_props_flatten(events: DataFrame) -> DataFrame:
    """Typed columns from each distinct event's key-value property list (first occurrence of a key wins)."""
    rows = events.distinct()

    def first_value(key: str, member: str) -> Column:
        def matches(p: Column) -> Column:
            return p["key"] == F.lit(key)

        return F.get(F.filter("event_props", matches), 0)["value"][member]

    cols = [first_value(key, member).alias(key) for key, member in EVENT_PROPERTY_KEYS]
    return rows.select("event_time", "customer_id", "event_name", "session_id",
                       F.size("event_props").cast("bigint").alias("prop_count"), *cols)


# ---------------------------------------------------------------- table-folder entry points


def _current(spark: SparkSession, root: str) -> DataFrame:
    return stages.current_offers(spark, root)


def build_offer_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    table = "offer_current_" + input_fingerprint(spark, [], {"source": root.rstrip("/")})
    return offer_current_upsert(spark, d.offers, table)


def build_journey_stage_events(spark: SparkSession, root: str) -> DataFrame:
    return stages.journey_events(spark, root)


def build_journey_stage_features(spark: SparkSession, root: str) -> DataFrame:
    cur = _current(spark, root)
    out = journey_stage_features(cur, stages.journey_events(spark, root))
    return StageStore(spark).replace("journey_stage_features", out)


def build_journey_stage_mix(spark: SparkSession, root: str) -> DataFrame:
    return journey_stage_mix(stages.journey_events(spark, root))


def build_journey_dropoff(spark: SparkSession, root: str) -> DataFrame:
    cur = _current(spark, root)
    return journey_dropoff(cur, stages.journey_events(spark, root))


def build_notification_normalize(spark: SparkSession, root: str) -> DataFrame:
    return stages.normalized_messages(spark, root)


def build_notification_channel_features(spark: SparkSession, root: str) -> DataFrame:
    return notification_channel_features(_current(spark, root), stages.normalized_messages(spark, root))


def build_channel_engagement(spark: SparkSession, root: str) -> DataFrame:
    feats = notification_channel_features(_current(spark, root), stages.normalized_messages(spark, root))
    return channel_engagement(feats)


def build_notification_timeline(spark: SparkSession, root: str) -> DataFrame:
    return notification_timeline(_current(spark, root), stages.normalized_messages(spark, root))


def build_channel_summary(spark: SparkSession, root: str) -> DataFrame:
    return channel_summary(stages.normalized_messages(spark, root))


def build_journey_with_notifications(spark: SparkSession, root: str) -> DataFrame:
    cur = stages.current_offers(spark, root)
    stage_features = journey_stage_features(cur, stages.journey_events(spark, root))
    channels = notification_channel_features(cur, stages.normalized_messages(spark, root))
    return journey_with_notifications(cur, stage_features, channels)


def build_last_touch_latency(spark: SparkSession, root: str) -> DataFrame:
    return last_touch_latency(_current(spark, root), stages.normalized_messages(spark, root))


def build_rolling_activity(spark: SparkSession, root: str) -> DataFrame:
    return rolling_activity(LendingData(spark, root).events)


def build_event_props_flatten(spark: SparkSession, root: str) -> DataFrame:
    return event_props_flatten(LendingData(spark, root).events)
