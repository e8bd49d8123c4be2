"""Propensity scores: unification of score shards, attachment to offers, and model evaluation.

Score shards come one per model run with a packed key
``customer_id|application_id|yyyy-MM``.  ``score_unify`` unpacks and cleans
them into one table; every evaluation here reads that table (or the raw shards
for feature columns).  Rank metrics (AUC, KS, quantile edges) use the
two-level cumulative counts of ``operators.ranking`` so no task holds a whole
run's sorted scores.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import lit_date, month_start, utc_date
from ..functions.numbers import band, band_index, count_if, pct, safe_ratio
from ..operators.ranking import auc_ks, bin_by_edges, equal_frequency_edges, nearest_rank_quantiles
from ..operators.relational import asc, desc, top_row
from ..sources.schemas import FEATURE_COLUMNS
from ..sources.store import StageStore
from ..sources.tables import LendingData
from . import stages
from .common import write_stage

ALLOWED_SPLITS = ["train", "test", "oot", "production"]
UNIFIED_COLUMNS = [
    "customer_id",
    "application_id",
    "period",
    "model_run",
    "split_tagging",
    "flag_takeup",
    "scores",
    "scores_bin",
]
CURRENT_RUN = "propensity_iter5"
PREVIOUS_RUN = "propensity_iter4"

# Right-closed upper edges of the ten risk-score bands (band 1 = up to 496, 10 = above 827).
RISK_BAND_EDGES = [496, 671, 734, 765, 786, 801, 812, 821, 827]

# Propensity tiers by score bin.
TIER_EDGES = [2, 6]
TIER_LABELS = ["Low", "Medium", "High"]


def risk_score_bands(score: str | Column) -> Column:
    """Risk band 1-10 of a calibrated risk score (right-closed edges; higher is safer); null without a score."""
    return band_index(score, RISK_BAND_EDGES, right_closed=True, first=1)


def propensity_tier(bin_col: str | Column) -> Column:
    return band(bin_col, TIER_EDGES, TIER_LABELS, right_closed=True)


# ---------------------------------------------------------------- unification


def _unpacked(scores: DataFrame) -> DataFrame:
    parts = F.split(F.col("primary_key"), r"\|")
    period_text = F.get(parts, 2)
    period = F.when(period_text.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"), F.to_date(F.concat(period_text, F.lit("-01"))))
    empty_part = F.exists(parts, lambda p: p == F.lit(""))
    split = F.coalesce(F.col("split_tagging"), F.lit("production"))
    reason = (
        F.when(F.col("primary_key").isNull(), F.lit("null_key"))
        .when(F.size(parts) < 3, F.lit("too_few_parts"))
        .when(empty_part, F.lit("empty_part"))
        .when(period.isNull(), F.lit("bad_period"))
        .when(~split.isin(*ALLOWED_SPLITS), F.lit("split_not_allowed"))
    )
    return scores.distinct().select(
        "*",
        F.get(parts, 0).alias("customer_id"),
        F.get(parts, 1).alias("application_id"),
        period.alias("period"),
        split.alias("_split"),
        reason.alias("drop_reason"),
    )


def score_unify(scores: DataFrame) -> DataFrame:
    """Unpacked, cleaned and stacked score rows of every run."""
    u = _unpacked(scores).where(F.col("drop_reason").isNull())
    return u.select(
        "customer_id",
        "application_id",
        "period",
        "model_run",
        F.col("_split").alias("split_tagging"),
        "flag_takeup",
        "scores",
        "scores_bin",
    )


def score_unify_drops(scores: DataFrame) -> DataFrame:
    """Distinct input rows per model run and outcome ('kept' or the drop reason)."""
    u = _unpacked(scores)
    return u.groupBy("model_run", F.coalesce("drop_reason", F.lit("kept")).alias("outcome")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def one_score_per_customer_period(unified: DataFrame, model_run: str) -> DataFrame:
    """One row per (customer_id, period) of a run: the smallest application_id, then the lowest score.

    A run can repeat an application id for the same customer and month; the
    lowest score, then the lowest bin, decides so the pick repeats.
    """
    rows = unified.where(F.col("model_run") == model_run)
    return top_row(rows, ["customer_id", "period"], [asc("application_id"), asc("scores", nulls_last=True), asc("scores_bin", nulls_last=True)])


def score_attach(snapshot: DataFrame, unified: DataFrame, model_run: str = CURRENT_RUN) -> DataFrame:
    """Snapshot rows with the month's score, bin and propensity tier ('No Score' without one)."""
    scores = one_score_per_customer_period(unified, model_run).select(
        "customer_id", F.col("period").alias("_period"), "scores", "scores_bin"
    )
    joined = snapshot.withColumn("_period", month_start("business_date")).join(scores, ["customer_id", "_period"], "left")
    return joined.withColumn(
        "propensity_tier", F.coalesce(propensity_tier("scores_bin"), F.lit("No Score"))
    ).drop("_period")


def score_asof_fallback(targets: DataFrame, unified: DataFrame) -> DataFrame:
    """Score per (customer_id, month): newest earlier-month score, else the same month's, else none.

    Candidates are first reduced to the best one per (customer, period) by an
    aggregate; the as-of step then runs over each customer's few periods with a
    window on the union of targets and candidates, so no pairs are formed.
    """
    order = F.struct(F.col("scores"), F.col("application_id"), F.col("model_run"))
    best = unified.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "period").agg(
        F.min(F.struct(order.alias("o"), F.col("scores_bin").alias("b"))).alias("_c")
    )
    cand = best.select(
        "customer_id",
        F.col("period").alias("_t"),
        F.lit(0).alias("_is_target"),
        F.struct(
            F.col("period").alias("score_period"),
            F.col("_c.o.model_run").alias("model_run"),
            F.col("_c.o.scores").alias("scores"),
            F.col("_c.b").alias("scores_bin"),
        ).alias("_cand"),
    )
    tgt = targets.select(
        "customer_id", F.col("month").alias("_t"), F.lit(1).alias("_is_target"), F.lit(None).alias("_cand")
    )
    stacked = cand.unionByName(tgt.withColumn("_cand", F.lit(None).cast(cand.schema["_cand"].dataType)))
    # Targets sort before candidates of the same period, so "earlier" means strictly before.
    w = Window.partitionBy("customer_id").orderBy(F.col("_t"), F.col("_is_target").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_prev = stacked.withColumn("_earlier", F.last("_cand", ignorenulls=True).over(w)).where(F.col("_is_target") == 1)
    same = cand.select("customer_id", F.col("_t"), F.col("_cand").alias("_same"))
    out = with_prev.join(same, ["customer_id", "_t"], "left")
    pick = F.coalesce(F.col("_earlier"), F.col("_same"))
    source = F.when(F.col("_earlier").isNotNull(), F.lit("earlier")).when(F.col("_same").isNotNull(), F.lit("same")).otherwise(
        F.lit("none")
    )
    return out.select(
        "customer_id",
        F.col("_t").alias("month"),
        pick["score_period"].alias("score_period"),
        pick["model_run"].alias("model_run"),
        pick["scores"].alias("scores"),
        pick["scores_bin"].alias("scores_bin"),
        source.alias("score_source"),
    )


# ---------------------------------------------------------------- risk scores from eligibility lists


def monthly_risk_score(lists: DataFrame) -> DataFrame:
    """Per (customer_id, period): the risk score of the month's latest list row with a score (lowest on ties)."""
    rows = lists.where(F.col("ews_calibrated_score").isNotNull()).select(
        "customer_id", month_start("business_date").alias("period"), "business_date", "ews_calibrated_score"
    )
    best = top_row(rows, ["customer_id", "period"], [desc("business_date"), asc("ews_calibrated_score")])
    return best.select(
        "customer_id", "period", "ews_calibrated_score",
        risk_score_bands("ews_calibrated_score").alias("risk_band"),
    )


def monthly_risk_group(lists: DataFrame) -> DataFrame:
    """Per (customer_id, period): risk_group of the month's latest list row with one (alphabetical on ties)."""
    rows = lists.where(F.col("risk_group").isNotNull()).select(
        "customer_id", month_start("business_date").alias("period"), "business_date", "risk_group"
    )
    return top_row(rows, ["customer_id", "period"], [desc("business_date"), asc("risk_group")]).drop("business_date")


def score_risk_matrix(unified: DataFrame, lists: DataFrame) -> DataFrame:
    """Distinct customers per (run, period, propensity bin, risk band, take-up)."""
    keyed = unified.join(monthly_risk_score(lists), ["customer_id", "period"], "left")
    dims = ["model_run", "period", "scores_bin", "risk_band", "flag_takeup"]
    return (
        keyed.select(*dims, "customer_id")
        .distinct()
        .groupBy(*dims)
        .agg(F.count("customer_id").cast("bigint").alias("customers"))
    )


def targeting_actions(unified: DataFrame, lists: DataFrame, model_run: str = CURRENT_RUN) -> DataFrame:
    """Targeting action per scored customer-period from propensity tier and risk band (higher band is safer)."""
    rows = unified.where(F.col("model_run") == model_run).join(
        monthly_risk_score(lists), ["customer_id", "period"], "left"
    )
    tier = propensity_tier("scores_bin")
    rb = F.col("risk_band")
    action = (
        F.when(rb.isNull(), F.lit("exclude"))
        .when(rb <= 3, F.lit("reject"))
        .when((tier == "High") & (rb >= 7), F.lit("priority"))
        .when((tier.isin("High", "Medium") & rb.between(4, 6)) | ((tier == "Medium") & (rb >= 7)), F.lit("conditional"))
        .otherwise(F.lit("monitor"))
    )
    return rows.select("customer_id", "application_id", "period", tier.alias("propensity_tier"), "risk_band",
                       action.alias("action"))


def risk_concentration(unified: DataFrame, lists: DataFrame, model_run: str = CURRENT_RUN,
                       top_high_max: float = 20.0, top_low_min: float = 50.0, any_high_max: float = 30.0,
                       next_high_max: float = 15.0) -> DataFrame:
    """Shares of high- and low-risk customers per propensity bin against limits for all bins, the highest and the next lower one.

    A customer who is high-risk in one month and low-risk in another counts in both shares.
    """
    rows = unified.where(F.col("model_run") == model_run).join(
        monthly_risk_group(lists), ["customer_id", "period"], "left"
    ).withColumn("risk_group", F.coalesce("risk_group", F.lit("UNKNOWN")))
    per_customer = rows.groupBy("scores_bin", "customer_id").agg(
        count_if(F.col("risk_group") == "HIGH").alias("_high"), count_if(F.col("risk_group") == "LOW").alias("_low"))
    agg = per_customer.groupBy("scores_bin").agg(
        F.count("customer_id").cast("bigint").alias("customers"), count_if(F.col("_high") > 0).alias("_high"), count_if(F.col("_low") > 0).alias("_low"))
    # One row per bin, ten at most, is ranked here.
    out = agg.withColumn("_place", F.row_number().over(Window.orderBy(F.col("scores_bin").desc_nulls_last())))
    high, low = pct("_high", "customers"), pct("_low", "customers")
    breach = (
        (high > any_high_max) | ((F.col("_place") == 1) & ((high >= top_high_max) | (low <= top_low_min)))
        | ((F.col("_place") == 2) & (high >= next_high_max))
    )
    return out.select("scores_bin", "customers", high.alias("high_pct"), low.alias("low_pct"),
                      F.coalesce(breach, F.lit(False)).alias("breach"))


# ---------------------------------------------------------------- bins and distributions


def score_deciles(unified: DataFrame, fit_on: str = "train", n_bins: int = 10) -> DataFrame:
    """Equal-frequency re-binning per run, fitted on one split (or all rows of a run without it)."""
    has_fit = unified.groupBy("model_run").agg(F.max(F.col("split_tagging") == fit_on).alias("_has"))
    rows = unified.join(has_fit, ["model_run"], "inner")
    fit = rows.where(~F.coalesce(F.col("_has"), F.lit(False)) | (F.col("split_tagging") == fit_on))
    edges = equal_frequency_edges(fit, ["model_run"], "scores", n_bins)
    out = rows.join(edges, ["model_run"], "left")
    return out.select("model_run", "customer_id", "application_id", "period", "scores",
                      bin_by_edges(F.col("scores"), F.col("edges")).alias("decile"))


def score_bin_performance(unified: DataFrame) -> DataFrame:
    """Take-up rate per run and bin, whether it rises with the bin, and the top-to-bottom ratio."""
    per_bin = unified.groupBy("model_run", "scores_bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_scored"),
        count_if(F.col("flag_takeup") == 1).alias("takeups"),
    ).withColumn("takeup_rate", pct("takeups", "rows_scored", 2))
    w = Window.partitionBy("model_run").orderBy("scores_bin")
    with_prev = per_bin.withColumn("_drop", F.when(F.col("takeup_rate") < F.lag("takeup_rate").over(w), 1).otherwise(0))
    wr = Window.partitionBy("model_run")
    lowest = F.min_by("takeup_rate", "scores_bin").over(wr)
    highest = F.max_by("takeup_rate", "scores_bin").over(wr)
    return with_prev.select(
        "model_run", "scores_bin", "rows_scored", "takeups", "takeup_rate",
        (F.max("_drop").over(wr) == 0).alias("monotonic"),
        safe_ratio(highest, lowest).alias("top_bottom_ratio"),
    )


def score_distribution(unified: DataFrame, low: float = 5.0, high: float = 20.0) -> DataFrame:
    """Share of rows per bin within each run and period, flagged outside [low, high] percent."""
    counts = unified.groupBy("model_run", "period", "scores_bin").agg(F.count(F.lit(1)).cast("bigint").alias("rows_in_bin"))
    share = pct("rows_in_bin", F.sum("rows_in_bin").over(Window.partitionBy("model_run", "period")))
    return counts.withColumn("share_pct", share).withColumn(
        "out_of_range", (F.col("share_pct") < low) | (F.col("share_pct") > high)
    )


def score_migration(unified: DataFrame, run_a: str = PREVIOUS_RUN, run_b: str = CURRENT_RUN) -> DataFrame:
    """Bin-to-bin counts and shares between two runs for the same customer and period."""
    a = one_score_per_customer_period(unified, run_a).select("customer_id", "period", F.col("scores_bin").alias("bin_a"))
    b = one_score_per_customer_period(unified, run_b).select("customer_id", "period", F.col("scores_bin").alias("bin_b"))
    counts = a.join(b, ["customer_id", "period"], "inner").groupBy("bin_a", "bin_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )
    return counts.withColumn("share_of_a_pct", pct("customers", F.sum("customers").over(Window.partitionBy("bin_a")))).withColumn(
        "same_bin", F.col("bin_a") == F.col("bin_b")
    )


def score_quartiles_approx(unified: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and extremes with approximate quartiles (rank error about n / accuracy) per run and period."""
    q = F.percentile_approx("scores", [0.25, 0.5, 0.75], accuracy)
    agg = unified.groupBy("model_run", "period").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("scores").alias("min_score"),
        F.max("scores").alias("max_score"),
        q.alias("_q"),
    )
    return agg.select("model_run", "period", "n", "min_score", F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max_score")


def population_stability(unified: DataFrame, baseline: dt.date | None = None, smoothing: float = 0.0001,
                         limit: float = 0.25, n_bins: int = 10) -> DataFrame:
    """PSI of each period's bin mix against a baseline period (default: the run's earliest)."""
    counts = unified.groupBy("model_run", "period", "scores_bin").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("model_run", "period").agg(F.sum("_n").alias("_tot"))
    if baseline is None:
        base_period = totals.groupBy("model_run").agg(F.min("period").alias("baseline_period"))
    else:
        base_period = totals.select("model_run").distinct().withColumn("baseline_period", lit_date(baseline))
    grid = totals.join(base_period, ["model_run"], "inner").withColumn(
        "scores_bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)).cast("array<bigint>"))
    )
    share = counts.join(totals, ["model_run", "period"], "inner").select(
        "model_run", "period", "scores_bin", (F.col("_n") / F.col("_tot")).alias("_share")
    )
    actual = grid.join(share, ["model_run", "period", "scores_bin"], "left").withColumnRenamed("_share", "_a")
    expected = share.select("model_run", F.col("period").alias("baseline_period"), "scores_bin",
                            F.col("_share").alias("_e"))
    joined = actual.join(expected, ["model_run", "baseline_period", "scores_bin"], "left")
    a = F.greatest(F.coalesce("_a", F.lit(0.0)), F.lit(smoothing))
    e = F.greatest(F.coalesce("_e", F.lit(0.0)), F.lit(smoothing))
    psi = joined.where(F.col("period") != F.col("baseline_period")).groupBy("model_run", "baseline_period", "period").agg(
        F.sum((a - e) * F.log(a / e)).alias("psi")
    )
    return psi.withColumn("unstable", F.col("psi") > limit)


def score_drift_alert(unified: DataFrame, floor: float = 25.0) -> DataFrame:
    """High-tier share per run and period; alert when under ``floor`` this and the previous month."""
    share = unified.groupBy("model_run", "period").agg(
        pct(count_if(F.col("scores_bin").between(7, 9)), F.count(F.lit(1))).alias("high_share_pct")
    )
    prev = share.select("model_run", F.add_months("period", 1).alias("period"), F.col("high_share_pct").alias("_prev"))
    out = share.join(prev, ["model_run", "period"], "left")
    return out.select(
        "model_run", "period", "high_share_pct",
        F.coalesce((F.col("high_share_pct") < floor) & (F.col("_prev") < floor), F.lit(False)).alias("alert"),
    )


# ---------------------------------------------------------------- model metrics


def model_auc_gini(unified: DataFrame) -> DataFrame:
    """ROC AUC (ties count one half) and Gini = 2 x AUC - 1 per run and split."""
    m = auc_ks(unified, ["model_run", "split_tagging"], "scores", "flag_takeup")
    return m.select("model_run", "split_tagging", "positives", "negatives", "auc",
                    (F.lit(2.0) * F.col("auc") - F.lit(1.0)).alias("gini"))


def model_ks(unified: DataFrame) -> DataFrame:
    """Kolmogorov-Smirnov statistic and the smallest score reaching it per run and split."""
    return auc_ks(unified, ["model_run", "split_tagging"], "scores", "flag_takeup").select(
        "model_run", "split_tagging", "ks", "ks_score"
    )


def gap_grade(gap: Column) -> Column:
    """Relative train-to-test AUC drop graded at 2, 5 and 10 percent."""
    return (
        F.when(gap.isNull(), F.lit(None).cast("string"))
        .when(gap < 2, F.lit("underfit"))
        .when(gap <= 5, F.lit("healthy"))
        .when(gap <= 10, F.lit("moderate overfit"))
        .otherwise(F.lit("severe overfit"))
    )


def model_split_gaps(unified: DataFrame) -> DataFrame:
    """Train, test and OOT AUC per run with relative gaps and a grade."""
    auc = model_auc_gini(unified)
    wide = auc.groupBy("model_run").agg(
        F.max(F.when(F.col("split_tagging") == "train", F.col("auc"))).alias("auc_train"),
        F.max(F.when(F.col("split_tagging") == "test", F.col("auc"))).alias("auc_test"),
        F.max(F.when(F.col("split_tagging") == "oot", F.col("auc"))).alias("auc_oot"),
        F.max(F.col("split_tagging") == "train").alias("_has_train"),
    ).where(F.col("_has_train"))
    tt = F.lit(100.0) * F.try_divide(F.col("auc_train") - F.col("auc_test"), F.col("auc_train"))
    to = F.lit(100.0) * F.try_divide(F.col("auc_test") - F.col("auc_oot"), F.col("auc_test"))
    return wide.select("model_run", "auc_train", "auc_test", "auc_oot", tt.alias("train_test_gap_pct"),
                       to.alias("test_oot_gap_pct")).withColumn("grade", gap_grade(F.col("train_test_gap_pct")))


# ---------------------------------------------------------------- feature analysis


def _edge_text(e: Column) -> Column:
    return F.when(e == F.floor(e), F.floor(e).cast("bigint").cast("string")).otherwise(e.cast("string"))


def _bin_label(value: Column, edges: Column) -> Column:
    """'(-inf, e1]', '(e1, e2]', ..., '(ek, inf)' for a value and ascending edges; 'Missing' for null."""
    idx = bin_by_edges(value, edges)
    n = F.size(edges)
    lo = F.when(idx == 0, F.lit("-inf")).otherwise(_edge_text(F.element_at(edges, idx.cast("int"))))
    hi_closed = _edge_text(F.element_at(edges, (idx + 1).cast("int")))
    label = F.when(idx >= n, F.concat(F.lit("("), lo, F.lit(", inf)"))).otherwise(
        F.concat(F.lit("("), lo, F.lit(", "), hi_closed, F.lit("]"))
    )
    return F.when(value.isNull(), F.lit("Missing")).otherwise(label)


def feature_bad_rate(scores: DataFrame, feature: str = "f_txn_cnt_1m", edges: Sequence[float] = (0, 5, 10, 20),
                     event_value: int = 1, model_run: str = PREVIOUS_RUN) -> DataFrame:
    """Rows, bad, good, share and bad rate per right-closed feature bin (the event is 'bad')."""
    rows = scores.where(F.col("model_run") == model_run)
    edge_arr = F.array(*[F.lit(float(e)) for e in edges])
    binned = rows.select(_bin_label(F.col(feature).cast("double"), edge_arr).alias("bin"),
                         (F.col("flag_takeup") == event_value).alias("_bad"))
    agg = binned.groupBy("bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_in_bin"),
        count_if(F.col("_bad")).alias("bad"),
    ).withColumn("good", F.col("rows_in_bin") - F.col("bad"))
    return agg.withColumn("share_pct", pct("rows_in_bin", F.sum("rows_in_bin").over(Window.partitionBy()))).withColumn(
        "bad_rate_pct", pct("bad", "rows_in_bin")
    ).select("bin", "rows_in_bin", "bad", "good", "share_pct", "bad_rate_pct")


def iv_power(iv: Column) -> Column:
    return (
        F.when(iv < 0.02, F.lit("useless")).when(iv < 0.1, F.lit("weak")).when(iv < 0.3, F.lit("medium"))
        .when(iv < 0.5, F.lit("strong")).otherwise(F.lit("very strong"))
    )


def woe_iv_from_counts(counts: DataFrame, group: Sequence[str] = ("feature",)) -> DataFrame:
    """WoE per bin and IV per group from (group, bin, good, bad) counts."""
    g = list(group)
    w = Window.partitionBy(*g)
    pg = F.col("good") / F.sum("good").over(w)
    pb = F.col("bad") / F.sum("bad").over(w)
    with_pct = counts.withColumn("_pg", pg).withColumn("_pb", pb)
    woe = F.when((F.col("_pg") > 0) & (F.col("_pb") > 0), F.log(F.col("_pg") / F.col("_pb")))
    out = with_pct.withColumn("woe", woe).withColumn("iv_part", (F.col("_pg") - F.col("_pb")) * F.col("woe"))
    out = out.withColumn("iv", F.coalesce(F.sum("iv_part").over(w), F.lit(0.0)))
    return out.withColumn("power", iv_power(F.col("iv"))).drop("_pg", "_pb")


def feature_woe_iv(scores: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, event_value: int = 1,
                   model_run: str = PREVIOUS_RUN) -> DataFrame:
    """WoE and IV of every feature, each binned at its own nearest-rank deciles."""
    rows = scores.where(F.col("model_run") == model_run)
    long = rows.select((F.col("flag_takeup") == event_value).alias("_bad"), *features).unpivot(
        ["_bad"], list(features), "feature", "value"
    )
    q = nearest_rank_quantiles(long, ["feature"], "value", [(k, 10) for k in range(1, 10)])
    edges = q.groupBy("feature").agg(F.array_sort(F.collect_set("value")).alias("edges"))
    binned = long.join(edges, ["feature"], "left").select(
        "feature", _bin_label(F.col("value"), F.coalesce(F.col("edges"), F.array().cast("array<double>"))).alias("bin"),
        "_bad",
    )
    counts = binned.groupBy("feature", "bin").agg(
        count_if(~F.col("_bad")).alias("good"), count_if(F.col("_bad")).alias("bad")
    )
    return woe_iv_from_counts(counts).select("feature", "bin", "good", "bad", "woe", "iv_part", "iv", "power")


def feature_profile_by_bin(scores: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """Count, nulls, mean, deviation, extremes and approximate quartiles per feature, overall and per score bin."""
    long = scores.select("scores_bin", *features).unpivot(["scores_bin"], list(features), "feature", "value")
    aggs = [
        F.count("value").cast("bigint").alias("n"),
        count_if(F.col("value").isNull()).alias("n_null"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min_value"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("value").alias("max_value"),
    ]
    per_bin = long.groupBy("feature", "scores_bin").agg(*aggs)
    overall = long.groupBy("feature").agg(*aggs).withColumn("scores_bin", F.lit(None).cast("bigint"))
    out = per_bin.unionByName(overall)
    return out.select("feature", "scores_bin", "n", "n_null", "mean",
                      F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "min_value",
                      F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
                      "max_value")


def feature_correlation(scores: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows, in long form.

    Each row is spread into one (pair, x, y) row per unordered pair, so the
    statistics are one grouped aggregate with four measures, whatever the
    number of columns.
    """
    cols = list(columns) if columns is not None else [*FEATURE_COLUMNS, "scores", "flag_takeup"]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    spread = scores.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"),
                 F.col(b).cast("double").alias("y"))
        for a, b in pairs
    ])).alias("p")).select("p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = spread.groupBy("a", "b").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"), F.covar_samp("x", "y").alias("_c"),
        F.stddev_samp("x").alias("_sx"), F.stddev_samp("y").alias("_sy"),
    )
    denom = F.col("_sx") * F.col("_sy")
    r = F.when((F.col("n_pairs") >= 2) & (denom > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("_c") / denom)))
    r = F.when(F.col("a") == F.col("b"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    one_way = stats.select("a", "b", "n_pairs", r.alias("corr"))
    names = scores.sparkSession.createDataFrame([(a, b) for a, b in pairs], "a string, b string")
    full = names.join(one_way, ["a", "b"], "left").select(
        "a", "b", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"), "corr"
    )
    mirrored = full.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "n_pairs", "corr")
    out = full.unionByName(mirrored)
    return out.select(F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), "n_pairs", "corr")


# ---------------------------------------------------------------- score table validation


class ScoreValidationError(AssertionError):
    """Raised after the check table is written when any score check fails."""


SCORE_CHECKS = ["unique_key", "months_present", "bin_share", "rising_takeup", "score_range", "label_values", "dropped_keys", "run_overlap"]
# Checks that inform and never fail the job: broken keys must be dropped, and runs may overlap.
INFO_CHECKS = ["dropped_keys", "run_overlap"]


def score_table_validation(scores: DataFrame, low: float = 5.0, high: float = 20.0) -> DataFrame:
    """Eight checks per run on the unified score table: status INFO for two, else PASS when the check's value is 0."""
    unified = score_unify(scores)
    runs = scores.select("model_run").distinct()
    dup = (
        unified.groupBy("model_run", "customer_id", "application_id", "period").count().where(F.col("count") > 1)
        .groupBy("model_run").agg(F.count(F.lit(1)).alias("value")).withColumn("check", F.lit("unique_key"))
    )
    months = unified.select("model_run", "period").distinct()
    span = months.groupBy("model_run").agg(
        F.min("period").alias("_lo"), F.max("period").alias("_hi"), F.count(F.lit(1)).alias("_present")
    )
    missing = span.select(
        "model_run",
        ((F.year("_hi") - F.year("_lo")) * 12 + F.month("_hi") - F.month("_lo") + 1 - F.col("_present")).alias("value"),
        F.lit("months_present").alias("check"),
    )
    per_bin = unified.groupBy("model_run", "scores_bin").agg(
        F.count(F.lit(1)).alias("_n"), count_if(F.col("flag_takeup") == 1).alias("_t")
    )
    share = pct("_n", F.sum("_n").over(Window.partitionBy("model_run")))
    bin_share = per_bin.withColumn("_s", share).groupBy("model_run").agg(
        count_if((F.col("_s") < low) | (F.col("_s") > high)).alias("value")
    ).withColumn("check", F.lit("bin_share"))
    rate = F.col("_t") / F.col("_n")
    w = Window.partitionBy("model_run").orderBy("scores_bin")
    rising = per_bin.withColumn("_r", rate).withColumn("_prev", F.lag("_r").over(w)).groupBy("model_run").agg(
        count_if(F.col("_r") < F.col("_prev")).alias("value")
    ).withColumn("check", F.lit("rising_takeup"))
    rng = unified.groupBy("model_run").agg(
        count_if((F.col("scores") < 0) | (F.col("scores") > 1)).alias("value")
    ).withColumn("check", F.lit("score_range"))
    labels = unified.groupBy("model_run").agg(
        count_if(~F.coalesce(F.col("flag_takeup").isin(0, 1), F.lit(False))).alias("value")
    ).withColumn("check", F.lit("label_values"))
    dropped = score_unify_drops(scores).where(F.col("outcome") != "kept").groupBy("model_run").agg(F.sum("rows").alias("value")).withColumn(
        "check", F.lit("dropped_keys"))
    shared = months.groupBy("period").agg(F.count(F.lit(1)).alias("_runs")).where(F.col("_runs") > 1)
    overlap = months.join(shared, ["period"]).groupBy("model_run").agg(F.count(F.lit(1)).alias("value")).withColumn("check", F.lit("run_overlap"))
    parts = [dup, missing, bin_share, rising, rng, labels, dropped, overlap]
    out = parts[0].select("model_run", "check", "value")
    for p in parts[1:]:
        out = out.unionByName(p.select("model_run", "check", "value"))
    # Checks with no offending rows produce no group; fill them in as 0.
    grid = runs.withColumn("check", F.explode(F.array(*[F.lit(name) for name in SCORE_CHECKS])))
    full = grid.join(out, ["model_run", "check"], "left").select(
        "model_run", "check", F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value")
    )
    status = F.when(F.col("check").isin(*INFO_CHECKS), F.lit("INFO")).when(F.col("value") == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
    return full.withColumn("status", status)


# ---------------------------------------------------------------- training sets and behaviour features


def training_set_point_in_time(unified: DataFrame, transactions: DataFrame, events: DataFrame,
                               balances: DataFrame, model_run: str = PREVIOUS_RUN) -> DataFrame:
    """Labels of a run joined to behaviour of the month before their period (never the same month)."""
    labels = unified.where(F.col("model_run") == model_run).select("customer_id", "period", "flag_takeup",
                                                                   "split_tagging")
    txn = transactions.distinct().groupBy("customer_id", month_start("transaction_date").alias("_m")).agg(
        F.count(F.lit(1)).cast("bigint").alias("txn_count"), F.sum("transaction_amount").alias("txn_amount")
    )
    sess = events.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", month_start(utc_date("event_time")).alias("_m")
    ).agg(F.countDistinct("session_id").cast("bigint").alias("sessions"))
    bal = balances.distinct()
    last_day = bal.groupBy(month_start("full_date").alias("_m")).agg(F.max("full_date").alias("full_date"))
    end_bal = (
        bal.where(F.col("currency_code") == "IDR")
        .join(F.broadcast(last_day), ["full_date"], "inner")
        .groupBy("customer_id", "_m")
        .agg(F.sum("total_balance").alias("end_balance"))
    )
    keyed = labels.withColumn("_m", F.add_months("period", -1))
    out = keyed.join(txn, ["customer_id", "_m"], "left").join(sess, ["customer_id", "_m"], "left").join(
        end_bal, ["customer_id", "_m"], "left"
    )
    return out.select("customer_id", "period", "flag_takeup", "split_tagging", "txn_count", "txn_amount", "sessions",
                      "end_balance")


def trailing_features(transactions: DataFrame, as_of: dt.date = dt.date(2026, 1, 1),
                      windows: Sequence[int] = (1, 3, 6)) -> DataFrame:
    """Per customer at as_of: counts, sums, means, minimums and deviations over trailing month windows."""
    before = transactions.where(F.col("transaction_date") < lit_date(as_of))
    amt = F.col("transaction_amount")

    def inside(m: int) -> Column:
        return F.col("transaction_date") >= F.add_months(lit_date(as_of), -m)

    aggs = [F.max("transaction_date").alias("_last")]
    for m in windows:
        aggs += [
            count_if(inside(m)).alias(f"txn_count_{m}m"),
            F.sum(F.when(inside(m), amt)).alias(f"txn_sum_{m}m"),
            F.avg(F.when(inside(m), amt).cast("double")).alias(f"txn_mean_{m}m"),
            F.min(F.when(inside(m), amt)).alias(f"txn_min_{m}m"),
            F.stddev_samp(F.when(inside(m), amt).cast("double")).alias(f"txn_sd_{m}m"),
        ]
    agg = before.groupBy("customer_id").agg(*aggs)
    out = agg.withColumn("ratio_1_6", safe_ratio("txn_count_1m", "txn_count_6m")).withColumn(
        "days_since_last", F.datediff(lit_date(as_of), F.col("_last")).cast("bigint")
    )
    return out.select(
        "customer_id", "txn_count_1m", "txn_sum_1m", "txn_count_3m", "txn_sum_3m", "txn_mean_3m", "txn_min_3m",
        "txn_sd_3m", "txn_count_6m", "txn_sum_6m", "ratio_1_6", "days_since_last",
    )


# ---------------------------------------------------------------- table-folder entry points


def _unified(spark: SparkSession, root: str) -> DataFrame:
    return stages.unified_scores(spark, root)


def build_score_unify(spark: SparkSession, root: str) -> DataFrame:
    data = LendingData(spark, root)
    store = StageStore(spark)
    store.replace("score_unify_drops", score_unify_drops(data.scores))
    return store.replace("unified_scores", score_unify(data.scores))


def build_score_attach(spark: SparkSession, root: str) -> DataFrame:
    from .offers import offer_active_snapshot

    d = LendingData(spark, root)
    out = score_attach(stages.snapshot(spark, root), stages.unified_scores(spark, root))
    return out.select("business_date", "loan_offer_id", "customer_id", "scores", "scores_bin", "propensity_tier")


def build_score_asof_fallback(spark: SparkSession, root: str) -> DataFrame:
    from .offers import offer_active_snapshot

    d = LendingData(spark, root)
    targets = stages.snapshot(spark, root).select("customer_id", month_start("business_date").alias("month")).distinct()
    return score_asof_fallback(targets, stages.unified_scores(spark, root))


def build_score_risk_matrix(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return score_risk_matrix(stages.unified_scores(spark, root), d.lists)


def build_score_deciles(spark: SparkSession, root: str) -> DataFrame:
    return score_deciles(_unified(spark, root))


def build_score_bin_performance(spark: SparkSession, root: str) -> DataFrame:
    return score_bin_performance(_unified(spark, root))


def build_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return score_distribution(_unified(spark, root))


def build_score_migration(spark: SparkSession, root: str) -> DataFrame:
    return score_migration(_unified(spark, root))


def build_model_auc_gini(spark: SparkSession, root: str) -> DataFrame:
    return model_auc_gini(_unified(spark, root))


def build_model_ks(spark: SparkSession, root: str) -> DataFrame:
    return model_ks(_unified(spark, root))


def build_model_split_gaps(spark: SparkSession, root: str) -> DataFrame:
    return model_split_gaps(_unified(spark, root))


def build_population_stability(spark: SparkSession, root: str) -> DataFrame:
    return population_stability(_unified(spark, root))


def build_score_drift_alert(spark: SparkSession, root: str) -> DataFrame:
    return score_drift_alert(_unified(spark, root))


def build_score_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return score_quartiles_approx(_unified(spark, root))


def build_feature_bad_rate(spark: SparkSession, root: str) -> DataFrame:
    return feature_bad_rate(LendingData(spark, root).scores)


def build_feature_woe_iv(spark: SparkSession, root: str) -> DataFrame:
    return feature_woe_iv(LendingData(spark, root).scores)


def build_feature_profile_by_bin(spark: SparkSession, root: str) -> DataFrame:
    return feature_profile_by_bin(LendingData(spark, root).scores)


def build_feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    return feature_correlation(LendingData(spark, root).scores)


def build_risk_concentration(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return risk_concentration(stages.unified_scores(spark, root), d.lists)


def build_targeting_actions(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return targeting_actions(stages.unified_scores(spark, root), d.lists)


def build_training_set_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    out = training_set_point_in_time(stages.unified_scores(spark, root), d.transactions, d.events, d.balances)
    return write_stage(spark, "propensity_training_set", out)


def build_trailing_features(spark: SparkSession, root: str) -> DataFrame:
    return trailing_features(LendingData(spark, root).transactions)


def build_score_table_validation(spark: SparkSession, root: str) -> DataFrame:
    """Write the check table, then fail when any check failed."""
    results = write_stage(spark, "score_table_checks", score_table_validation(LendingData(spark, root).scores))
    failed = results.where(F.col("status") == "FAIL").orderBy("model_run", "check").collect()
    if failed:
        summary = ", ".join(f"{r.model_run}:{r.check}={r.value}" for r in failed)
        raise ScoreValidationError(f"score table checks failed: {summary}")
    return results
