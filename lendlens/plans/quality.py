"""Data-quality checks on the lending tables and the take-up flow.

Each check returns a DataFrame of findings and never raises, except the
``assert_*`` helpers that jobs call to stop a run whose stages lost or
multiplied rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import lit_date, month_diff, month_label, utc_date
from ..functions.numbers import count_if, pct
from ..functions.text import clean_key
from ..operators.ranking import nearest_rank_quantiles
from ..sources.schemas import LENDING_TABLES
from ..sources.tables import LendingData
from . import stages
from .common import AS_OF, current_vintage


class StageCheckError(AssertionError):
    """A stage of a job lost or multiplied rows, or repeated a key."""


def assert_rows_conserved(stages: Mapping[str, DataFrame]) -> None:
    counts = {name: df.count() for name, df in stages.items()}
    if len(set(counts.values())) > 1:
        raise StageCheckError(f"stages changed the row count: {counts}")


def assert_no_duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "stage") -> None:
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise StageCheckError(f"{name} repeats key {dup[0].asDict()}")


def assert_stages_sound(stages: Mapping[str, DataFrame], key: Sequence[str]) -> None:
    """One job: every stage has the same row count and no stage repeats ``key``."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*[F.col(k) for k in key]).alias("keys"))
             .select(F.lit(name).alias("stage"), "rows", "keys") for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    found = {r.stage: (r.rows, r.keys) for r in out.collect()}
    if len({rows for rows, _ in found.values()}) > 1:
        raise StageCheckError(f"stages changed the row count: {found}")
    repeated = [name for name, (rows, keys) in found.items() if rows != keys]
    if repeated:
        raise StageCheckError(f"stages repeat the key {list(key)}: {repeated}")


def dq_duplicate_keys(df: DataFrame, keys: Sequence[str] = ("deal_reference", "business_date")) -> DataFrame:
    """Keys on more than one row: rows, distinct full rows, surplus and whether the repeats are exact copies."""
    keys = list(keys)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_row.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias("rows"),
                                     F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
    return agg.where(F.col("rows") > 1).select(*keys, "rows", "distinct_rows", (F.col("rows") - 1).alias("surplus"),
                                               (F.col("distinct_rows") == 1).alias("exact_only"))


def dq_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count and filled percentage of every column of every table (repeats included)."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = agg.unpivot(["_rows"], df.columns, "column_name", "nulls")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("_rows").cast("bigint").alias("rows"), F.col("nulls").cast("bigint").alias("nulls")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("pct_filled", pct(F.col("rows") - F.col("nulls"), "rows"))


# Date column read by the freshness profile of each table (None: the table has none).
DATE_COLUMNS = {
    "loan_offers": "business_date", "bank_customers": "business_date", "eligibility_lists": "business_date",
    "loan_facilities": "business_date", "loan_vintage": "business_date", "collection_calls": "business_date",
    "notifications": "notification_created_at", "app_events": "event_time", "campaign_messages": "event_ts",
    "model_scores": None, "account_balances": "full_date", "bank_transactions": "transaction_date",
}


def _as_date(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    return utc_date(c) if isinstance(dtype, T.TimestampType) else F.col(c)


def dq_table_profile(tables: Mapping[str, DataFrame], as_of: dt.date = AS_OF) -> DataFrame:
    """Per table: rows, distinct rows, distinct first-column values, date range and freshness."""
    parts = []
    for name, df in tables.items():
        dcol = DATE_COLUMNS.get(name)
        first = df.columns[0]
        d = _as_date(df, dcol) if dcol else F.lit(None).cast("date")
        agg = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.min(d).alias("min_date"), F.max(d).alias("max_date"))
        distinct = df.distinct().agg(F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
        firsts = df.select(first).where(F.col(first).isNotNull()).distinct().agg(
            F.count(F.lit(1)).cast("bigint").alias("distinct_first")
        )
        parts.append(agg.crossJoin(distinct).crossJoin(firsts).select(
            F.lit(name).alias("table_name"), "rows", "distinct_rows", "distinct_first", "min_date", "max_date",
            F.datediff(lit_date(as_of), F.col("max_date")).cast("bigint").alias("freshness_days"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_period_coverage(monthly_rows: Mapping[str, DataFrame], year: int = 2025) -> DataFrame:
    """Every expected month per table: rows in it and whether it is present.

    ``monthly_rows`` maps a table name to a frame with one ``month`` ('yyyy-MM')
    column per row.
    """
    months = [f"{year}-{m:02d}" for m in range(1, 13)]
    parts = []
    for name, df in monthly_rows.items():
        counts = df.groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        grid = df.sparkSession.createDataFrame([(name, m) for m in months], "table_name string, month string")
        parts.append(grid.join(counts, ["month"], "left").select("table_name", "month", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("present", F.col("rows") > 0)


def dq_value_range(scores: DataFrame) -> DataFrame:
    """Per run: score extremes, exact nearest-rank quartiles, nulls and out-of-bound counts."""
    q = nearest_rank_quantiles(scores, ["model_run"], "scores", [(1, 4), (2, 4), (3, 4)])
    wide = q.groupBy("model_run").agg(*[F.max(F.when(F.col("q") == i, F.col("scores"))).alias(n)
                                        for i, n in enumerate(["q1", "median", "q3"])])
    agg = scores.groupBy("model_run").agg(
        F.min("scores").alias("min_score"), F.max("scores").alias("max_score"),
        count_if(F.col("scores").isNull()).alias("null_scores"),
        count_if((F.col("scores") < 0) | (F.col("scores") > 1)).alias("scores_out"),
        count_if((F.col("scores_bin") < 0) | (F.col("scores_bin") > 9)).alias("bins_out"),
    )
    out = agg.join(wide, ["model_run"], "left")
    return out.select("model_run", "min_score", "q1", "median", "q3", "max_score", "null_scores", "scores_out",
                      "bins_out", ((F.col("scores_out") == 0) & (F.col("bins_out") == 0)).alias("ok"))


def dq_format_check(notifications: DataFrame, calls: DataFrame) -> DataFrame:
    """Pattern classes of reminder links and vendor call dates: counts, shares, lengths and extractability."""
    link = F.col("deep_link")
    link_class = (
        F.when(link.isNull(), F.lit("null")).when(link.rlike("dealRef=[A-Za-z0-9]"), F.lit("dealRef"))
        .when(link.rlike("ref=[A-Za-z0-9]"), F.lit("ref")).otherwise(F.lit("no_id"))
    )
    d = F.col("call_date")
    date_class = (
        F.when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit("iso_date"))
        .when(d.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.lit("dmy_date"))
        .when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.lit("timestamp"))
        .when(d.isNull() | (F.trim(d) == ""), F.lit("empty")).otherwise(F.lit("other"))
    )
    links = notifications.select(F.lit("deep_link").alias("check_name"), link_class.alias("class"),
                                 F.length(link).alias("_len"))
    dates = calls.select(F.lit("call_date").alias("check_name"), date_class.alias("class"), F.length(d).alias("_len"))
    agg = links.unionByName(dates).groupBy("check_name", "class").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("_len").cast("bigint").alias("min_len"),
        F.max("_len").cast("bigint").alias("max_len"),
    )
    out = agg.withColumn("pct", pct("rows", F.sum("rows").over(Window.partitionBy("check_name"))))
    return out.select("check_name", "class", "rows", "pct", "min_len", "max_len",
                      F.col("class").isin("dealRef", "iso_date", "dmy_date", "timestamp").alias("extractable"))


def dq_join_coverage(calls: DataFrame, vintage: DataFrame) -> DataFrame:
    """Per vendor: call rows matching a known loan as typed and after trimming and upper-casing the key."""
    loans = vintage.select("deal_reference").where(F.col("deal_reference").isNotNull()).distinct()
    raw = loans.select(F.col("deal_reference").alias("card_no"), F.lit(True).alias("_raw"))
    clean = loans.select(F.col("deal_reference").alias("_clean_key"), F.lit(True).alias("_clean"))
    # One row per vendor and key, so a much-called loan takes one row through the joins.
    rows = calls.groupBy("vendor_name", "card_no").agg(F.count(F.lit(1)).alias("_n")).withColumn("_clean_key", clean_key("card_no"))
    joined = rows.join(raw, ["card_no"], "left").join(clean, ["_clean_key"], "left")
    agg = joined.groupBy("vendor_name").agg(
        F.sum("_n").cast("bigint").alias("calls"),
        F.sum(F.when(F.col("_raw"), F.col("_n")).otherwise(0)).cast("bigint").alias("matched_raw"),
        F.sum(F.when(F.col("_clean"), F.col("_n")).otherwise(0)).cast("bigint").alias("matched_clean"),
    )
    return agg.select("vendor_name", "calls", "matched_raw", "matched_clean", pct("matched_clean", "calls", 2).alias("match_pct"),
                      (F.col("matched_clean") - F.col("matched_raw")).alias("unmatched_case_or_space"),
                      (F.col("calls") - F.col("matched_clean")).alias("unmatched"))


def dq_row_conservation(stages: Sequence[tuple[str, DataFrame]], conserved_from: int = 3) -> DataFrame:
    """Rows and distinct customers per stage, the change from the previous stage and whether it was conserved."""
    parts = []
    for i, (name, df) in enumerate(stages, start=1):
        per_cust = df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_cust.agg(F.sum("_n").cast("bigint").alias("rows"),
                                  F.count("customer_id").cast("bigint").alias("customers"))
                     .select(F.lit(i).cast("bigint").alias("stage_order"), F.lit(name).alias("stage"), "rows", "customers"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.orderBy("stage_order")
    delta = F.col("rows") - F.lag("rows").over(w)
    return out.withColumn("row_delta", delta).withColumn(
        "conserved", F.when(F.col("stage_order") >= conserved_from, F.col("row_delta") == 0)
    )


def dq_filter_impact(offers: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Rows and customers surviving each filter alone and together with all earlier ones."""
    names = list(filters)
    alone = {n: F.coalesce(c, F.lit(False)) for n, c in filters.items()}
    cumulative, acc = {}, F.lit(True)
    for n in names:
        acc = acc & alone[n]
        cumulative[n] = acc
    rows = offers.distinct()
    per_cust = rows.groupBy("customer_id").agg(
        *[count_if(alone[n]).alias(f"a{i}") for i, n in enumerate(names)],
        *[count_if(cumulative[n]).alias(f"c{i}") for i, n in enumerate(names)],
    )
    nn = F.col("customer_id").isNotNull()
    agg = per_cust.agg(
        *[F.sum(f"a{i}").alias(f"ar{i}") for i in range(len(names))],
        *[count_if(nn & (F.col(f"a{i}") > 0)).alias(f"ac{i}") for i in range(len(names))],
        *[F.sum(f"c{i}").alias(f"cr{i}") for i in range(len(names))],
        *[count_if(nn & (F.col(f"c{i}") > 0)).alias(f"cc{i}") for i in range(len(names))],
    )
    structs = [F.struct(F.lit(i + 1).cast("bigint").alias("filter_order"), F.lit(n).alias("filter_name"),
                        F.coalesce(F.col(f"ar{i}"), F.lit(0)).cast("bigint").alias("alone_rows"),
                        F.col(f"ac{i}").cast("bigint").alias("alone_customers"),
                        F.coalesce(F.col(f"cr{i}"), F.lit(0)).cast("bigint").alias("cumulative_rows"),
                        F.col(f"cc{i}").cast("bigint").alias("cumulative_customers"))
               for i, n in enumerate(names)]
    return agg.select(F.explode(F.array(*structs)).alias("f")).select("f.*")


def dq_date_lag(clean_calls: DataFrame, late_days: int = 2) -> DataFrame:
    """Delay between a call and its report date: histogram by call month and report month."""
    rows = clean_calls.where(F.col("call_day").isNotNull()).select(
        month_label("call_day").alias("call_month"), month_label("business_date").alias("report_month"),
        F.datediff("business_date", "call_day").cast("bigint").alias("lag_days"),
    )
    return rows.groupBy("call_month", "report_month", "lag_days").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls")
    ).withColumn("late", F.col("lag_days") > late_days)


def dq_lookback_provenance(campaigns: DataFrame) -> DataFrame:
    """Per snapshot date: which lookback offset supplied the campaign segment, or the product fallback."""
    counts = campaigns.groupBy("business_date", F.col("lookback_offset").alias("provenance")).agg(
        F.count(F.lit(1)).cast("bigint").alias("offers")
    )
    return counts.withColumn("pct", pct("offers", F.sum("offers").over(Window.partitionBy("business_date"))))


def dq_compare_tables(facilities: DataFrame, vintage: DataFrame) -> DataFrame:
    """Facilities per date only in the master, only in the vintage panel, in both, and with differing limits."""
    left = facilities.select("facility_reference", "business_date", "plafond_awal").distinct().groupBy(
        "facility_reference", "business_date").agg(F.max("plafond_awal").alias("plafond_awal"), F.lit(True).alias("_l"))
    right = current_vintage(vintage, "facility_reference", "plafond_facility").groupBy("facility_reference", "business_date").agg(
        F.max("plafond_facility").alias("plafond_facility"), F.lit(True).alias("_r")
    )
    both = left.join(right, ["facility_reference", "business_date"], "full")
    in_both = F.col("_l").isNotNull() & F.col("_r").isNotNull()
    mismatch = in_both & ~F.coalesce(F.col("plafond_awal") == F.col("plafond_facility"), F.lit(False))
    return both.groupBy("business_date").agg(
        count_if(F.col("_r").isNull()).alias("left_only"), count_if(F.col("_l").isNull()).alias("right_only"),
        count_if(in_both).alias("both"), count_if(mismatch).alias("limit_mismatch"),
    )


def dq_rule_violations(vintage: DataFrame) -> DataFrame:
    """Row rules of the vintage panel: rows checked (all fields present) and violations per rule."""
    rows = vintage.distinct()
    s = F.col("loan_status")
    rules = [
        ("balance_sign", ["outstanding_balance"], F.col("outstanding_balance") <= 0),
        ("dates_ordered", ["facility_start_date", "start_date", "maturity_date"],
         (F.col("facility_start_date") <= F.col("start_date")) & (F.col("start_date") <= F.col("maturity_date"))),
        ("due_after_start", ["first_due_date", "start_date"], F.col("first_due_date") > F.col("start_date")),
        ("closed_fields", ["loan_status"], (s == "CLOSED") == F.col("closed_date").isNotNull()),
        ("wo_fields", ["loan_status"], (s != "WO") | F.col("writeoff_date").isNotNull()),
        ("mob_matches", ["mob", "start_date", "business_date"], F.col("mob") == month_diff("business_date", "start_date")),
    ]
    aggs = []
    for i, (_, fields, ok) in enumerate(rules):
        checked = F.lit(True)
        for f in fields:
            checked = checked & F.col(f).isNotNull()
        aggs += [count_if(checked).alias(f"k{i}"), count_if(checked & ~ok).alias(f"v{i}")]
    agg = rows.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("rule"), F.col(f"k{i}").alias("rows_checked"), F.col(f"v{i}").alias("violations"))
               for i, (name, _, _) in enumerate(rules)]
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*").withColumn(
        "pct", pct("violations", "rows_checked")
    )


def dq_share_threshold(demographics: DataFrame, limit: float = 20.0) -> DataFrame:
    """Snapshot dates and products whose share of 'Unknown' age tier exceeds ``limit`` percent."""
    agg = demographics.groupBy("business_date", "product_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("offers"), count_if(F.col("age_tier") == "Unknown").alias("unknown")
    )
    return agg.withColumn("unknown_pct", pct("unknown", "offers")).withColumn("breach", F.col("unknown_pct") > limit)


# ---------------------------------------------------------------- table-folder entry points


def _all_tables(d: LendingData) -> dict[str, DataFrame]:
    return {name: d.table(name) for name in LENDING_TABLES}


def build_dq_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return dq_duplicate_keys(LendingData(spark, root).vintage)


def build_dq_completeness(spark: SparkSession, root: str) -> DataFrame:
    return dq_completeness(_all_tables(LendingData(spark, root)))


def build_dq_table_profile(spark: SparkSession, root: str) -> DataFrame:
    return dq_table_profile(_all_tables(LendingData(spark, root)))


def build_dq_period_coverage(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    monthly = {
        "loan_offers": d.offers.select(month_label("business_date").alias("month")),
        "bank_customers": d.customers.select(month_label("business_date").alias("month")),
        "loan_facilities": d.facilities.select(month_label("business_date").alias("month")),
        "loan_vintage": d.vintage.select(month_label("business_date").alias("month")),
        "account_balances": d.balances.select(month_label("full_date").alias("month")),
    }
    unified = stages.unified_scores(spark, root)
    runs = [r[0] for r in unified.select("model_run").distinct().orderBy("model_run").collect()]
    for run in runs:
        monthly[f"model_scores:{run}"] = unified.where(F.col("model_run") == run).select(month_label("period").alias("month"))
    return dq_period_coverage(monthly)


def build_dq_value_range(spark: SparkSession, root: str) -> DataFrame:
    return dq_value_range(LendingData(spark, root).scores)


def build_dq_format_check(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return dq_format_check(d.notifications, d.calls)


def build_dq_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return dq_join_coverage(d.calls, d.vintage)


def build_dq_row_conservation(spark: SparkSession, root: str) -> DataFrame:
    from .offers import campaign_segmentation, complete_months, offer_demographics

    d = LendingData(spark, root)
    snap = stages.snapshot(spark, root)
    detail = stages.takeup_detail(spark, root)
    return dq_row_conservation([
        ("raw", d.offers), ("snapshot", snap), ("demographics", offer_demographics(snap, d.customers)),
        ("campaign", campaign_segmentation(snap, d.lists)), ("takeup", detail), ("cube_detail", complete_months(detail)),
    ])


def build_dq_filter_impact(spark: SparkSession, root: str) -> DataFrame:
    from .offers import snapshot_filters

    offers = LendingData(spark, root).offers
    return dq_filter_impact(offers, snapshot_filters(offers))


def build_dq_date_lag(spark: SparkSession, root: str) -> DataFrame:
    return dq_date_lag(stages.clean_calls(spark, root))


def build_dq_lookback_provenance(spark: SparkSession, root: str) -> DataFrame:
    return dq_lookback_provenance(stages.takeup_detail(spark, root))


def build_dq_compare_tables(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return dq_compare_tables(d.facilities, d.vintage)


def build_dq_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return dq_rule_violations(LendingData(spark, root).vintage)


def build_dq_share_threshold(spark: SparkSession, root: str) -> DataFrame:
    from .offers import offer_demographics

    return dq_share_threshold(offer_demographics(stages.snapshot(spark, root), LendingData(spark, root).customers))
