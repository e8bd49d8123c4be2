"""Portfolio risk: delinquency buckets, facility roll-ups, write-offs, provisions, vintage and roll rates.

Every job reads the vintage panel "as last loaded" (``current_vintage``).
Balances are stored negative and are flipped to positive here.  Per-loan
running values (worst DPD so far) use windows partitioned by loan, whose size
is bounded by the number of month-ends; everything else is an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import is_month_end, month_diff, month_label, month_start
from ..functions.numbers import band_index, count_if, money_sum, pct, safe_ratio
from ..operators.relational import desc, top_row
from ..sources.tables import LendingData
from .common import current_vintage, write_stage

# Days-past-due bucket upper edges (right-closed): 0 (or null), 1-30, ..., 151-180, above 180.
DPD_BUCKET_EDGES = [0, 30, 60, 90, 120, 150, 180]
# Collectability grade upper edges (right-closed): grade 1 = current, 2 up to 90, 3 up to 120, 4 up to 150, 5 above.
COLLECT_GRADE_EDGES = [0, 90, 120, 150]
BALANCE_THRESHOLDS = [0, 3, 10, 30]
PANEL_THRESHOLDS = [1, 30, 90]


def dpd_buckets(dpd="dpd"):
    """DPD bucket 0 (current or null), 1-6 in 30-day steps, 7 above 180 days."""
    d = F.coalesce(F.col(dpd) if isinstance(dpd, str) else dpd, F.lit(0))
    return band_index(d, DPD_BUCKET_EDGES, right_closed=True)


def collectability_grade(dpd="dpd"):
    """Collectability grade 1 (current or null) to 5, with upper edges 0, 90, 120 and 150 days."""
    d = F.coalesce(F.col(dpd) if isinstance(dpd, str) else dpd, F.lit(0))
    return band_index(d, COLLECT_GRADE_EDGES, right_closed=True, first=1)


def active_rows(vintage: DataFrame) -> DataFrame:
    return current_vintage(vintage, "loan_status", "dpd", "outstanding_balance", "deal_type").where(F.col("loan_status") == "ACTIVE")


def dpd_bucket_counts(vintage: DataFrame) -> DataFrame:
    """Active loans and flipped balance per date, DPD bucket and collectability grade."""
    rows = active_rows(vintage)
    return rows.groupBy("business_date", dpd_buckets().alias("dpd_bucket"), collectability_grade().alias("collect_grade")).agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"), (-F.sum("outstanding_balance")).alias("balance")
    )


def with_dpd_ever(current: DataFrame) -> DataFrame:
    """Current rows with dpd (null as 0), flipped balance and dpd_ever = worst DPD so far per loan."""
    w = Window.partitionBy("deal_reference").orderBy("business_date").rowsBetween(Window.unboundedPreceding, 0)
    return current.withColumn("dpd", F.coalesce(F.col("dpd"), F.lit(0)).cast("bigint")).withColumn(
        "balance", -F.col("outstanding_balance")
    ).withColumn("dpd_ever", F.max("dpd").over(w))


def facility_loan_rollup(vintage: DataFrame) -> DataFrame:
    """Per facility and date: active loans, newest active start, accounts ever, worst DPD and balances past thresholds."""
    rows = with_dpd_ever(current_vintage(vintage, "facility_reference", "loan_status", "start_date", "dpd", "outstanding_balance",
                                         "ckpn_drawn", "ckpn_undrawn"))
    first_seen = rows.groupBy("facility_reference", "deal_reference").agg(F.min("business_date").alias("business_date"))
    new_loans = first_seen.groupBy("facility_reference", "business_date").agg(F.count(F.lit(1)).alias("_new"))
    active = F.col("loan_status") == "ACTIVE"
    agg = rows.groupBy("facility_reference", "business_date").agg(
        count_if(active).alias("active_loans"),
        F.max(F.when(active, F.col("start_date"))).alias("latest_active_start"),
        F.max("dpd").alias("worst_dpd"),
        F.max("dpd_ever").alias("worst_dpd_ever"),
        *[F.sum(F.when(F.col("dpd") > x, F.col("balance")).otherwise(F.lit(0))).alias(f"bal_{x}dpd")
          for x in BALANCE_THRESHOLDS],
        *[F.sum(F.when(F.col("dpd_ever") > x, F.col("balance")).otherwise(F.lit(0))).alias(f"bal_{x}dpd_ever")
          for x in BALANCE_THRESHOLDS],
        F.sum("balance").alias("outstanding"),
        F.sum(money_sum(F.coalesce("ckpn_drawn", F.lit(0)), F.coalesce("ckpn_undrawn", F.lit(0)))).alias("provision"),
    )
    w = Window.partitionBy("facility_reference").orderBy("business_date").rowsBetween(Window.unboundedPreceding, 0)
    with_new = agg.join(new_loans, ["facility_reference", "business_date"], "left")
    return with_new.withColumn("accounts_ever", F.sum(F.coalesce("_new", F.lit(0))).over(w).cast("bigint")).drop("_new")


ROLLUP_COLUMNS = [
    "facility_reference", "business_date", "active_loans", "latest_active_start", "accounts_ever", "worst_dpd",
    "worst_dpd_ever", *[f"bal_{x}dpd" for x in BALANCE_THRESHOLDS], *[f"bal_{x}dpd_ever" for x in BALANCE_THRESHOLDS],
]


def writeoff_recovery(vintage: DataFrame) -> DataFrame:
    """Write-offs per facility in their own month (signs flipped), with lifetime totals per facility."""
    wo = current_vintage(vintage, "facility_reference", "writeoff_date", "principal_wo", "interest_wo", "ytd_recovery").where(F.col("writeoff_date").isNotNull())
    in_month = wo.where(month_start("business_date") == month_start("writeoff_date"))
    monthly = in_month.groupBy("facility_reference", month_label("writeoff_date").alias("wo_month")).agg(
        F.countDistinct("deal_reference").cast("bigint").alias("wo_count"),
        (-F.sum("principal_wo")).alias("principal"),
        (-F.sum("interest_wo")).alias("interest"),
        F.sum(F.coalesce("ytd_recovery", F.lit(0))).alias("recovery"),
    ).withColumn("wo_amount", money_sum("principal", "interest"))
    latest = top_row(wo.select("deal_reference", "facility_reference", "business_date", "ytd_recovery"),
                     ["deal_reference"], [desc("business_date")])
    lifetime_rec = latest.groupBy("facility_reference").agg(
        F.sum(F.coalesce("ytd_recovery", F.lit(0))).alias("lifetime_recovery")
    )
    lifetime_amt = monthly.groupBy("facility_reference").agg(F.sum("wo_amount").alias("lifetime_wo_amount"))
    out = monthly.join(lifetime_amt, ["facility_reference"], "left").join(lifetime_rec, ["facility_reference"], "left")
    return out.select("facility_reference", "wo_month", "wo_count", "principal", "interest", "wo_amount", "recovery",
                      "lifetime_wo_amount", "lifetime_recovery",
                      F.coalesce(F.col("lifetime_recovery") > 0, F.lit(False)).alias("has_recovery"))


def provision_volume(vintage: DataFrame) -> DataFrame:
    """Drawn plus undrawn loss provision per date and deal type (nulls as zero)."""
    rows = current_vintage(vintage, "deal_type", "ckpn_drawn", "ckpn_undrawn")
    drawn = F.sum(F.coalesce("ckpn_drawn", F.lit(0)))
    undrawn = F.sum(F.coalesce("ckpn_undrawn", F.lit(0)))
    agg = rows.groupBy("business_date", "deal_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"), drawn.alias("drawn"), undrawn.alias("undrawn")
    )
    return agg.withColumn("provision", money_sum("drawn", "undrawn"))


def cost_of_credit_mart(facilities: DataFrame, vintage: DataFrame, customers: DataFrame) -> DataFrame:
    """Facility x month-end mart: MOB, tenor, status, utilisation, DPD bucket, provision, write-off overrides.

    All loan-level inputs are reduced to the (facility, date) or facility grain
    before they meet the facility rows, so every join is one-to-one and no
    facility is dropped.
    """
    fac = facilities.select("facility_reference", "business_date", "cif", "facility_type", "plafond", "plafond_awal",
                            "start_date", "maturity_date").distinct()
    ids = customers.where(F.col("id_number").isNotNull()).groupBy(F.col("customer_id").alias("cif")).agg(
        F.max("id_number").alias("id_number")
    )
    rollup = facility_loan_rollup(vintage).select("facility_reference", "business_date", "active_loans", "worst_dpd",
                                                  "outstanding", "provision", "bal_30dpd", "bal_30dpd_ever")
    current = current_vintage(vintage, "facility_reference", "writeoff_date")
    first_wo = current.where(F.col("writeoff_date").isNotNull()).groupBy("facility_reference").agg(
        F.min("writeoff_date").alias("_first_wo")
    )
    lifetime = writeoff_recovery(vintage).select("facility_reference", "lifetime_wo_amount").distinct()
    joined = (
        fac.join(ids, ["cif"], "left")
        .join(rollup, ["facility_reference", "business_date"], "left")
        .join(first_wo, ["facility_reference"], "left")
        .join(lifetime, ["facility_reference"], "left")
    )
    written_off = F.coalesce(F.col("_first_wo") <= F.col("business_date"), F.lit(False))
    wo_month_reached = F.coalesce(month_start("_first_wo") <= month_start("business_date"), F.lit(False))
    status = F.when(written_off, F.lit("WO")).when(F.col("active_loans") > 0, F.lit("ACTIVE")).otherwise(F.lit("INACTIVE"))
    limit = F.greatest(F.col("plafond"), F.col("plafond_awal"))
    return joined.select(
        "facility_reference", "business_date", "cif", "id_number", "facility_type", "plafond",
        month_diff("business_date", "start_date").alias("mob"),
        month_diff("maturity_date", "start_date").alias("tenor_months"),
        status.alias("fac_status"),
        "outstanding",
        safe_ratio("outstanding", limit).alias("utilisation"),
        F.when(F.col("worst_dpd").isNotNull(), dpd_buckets("worst_dpd")).alias("dpd_bucket"),
        "provision",
        F.when(wo_month_reached & F.col("lifetime_wo_amount").isNotNull(), F.col("lifetime_wo_amount"))
        .otherwise(F.col("bal_30dpd")).alias("bal_30dpd"),
        F.when(wo_month_reached & F.col("lifetime_wo_amount").isNotNull(), F.col("lifetime_wo_amount"))
        .otherwise(F.col("bal_30dpd_ever")).alias("bal_30dpd_ever"),
    )


def delinquency_panel(vintage: DataFrame) -> DataFrame:
    """Loan x date: worst DPD so far, threshold flags and balances now and ever, new or repeat borrower."""
    rows = with_dpd_ever(current_vintage(vintage, "lfs_customer_id", "start_date", "dpd", "outstanding_balance", "loan_status", "mob"))
    first_start = rows.groupBy("lfs_customer_id").agg(F.min("start_date").alias("_first_start"))
    joined = rows.join(first_start, ["lfs_customer_id"], "left")
    cols = []
    for x in PANEL_THRESHOLDS:
        cols += [(F.col("dpd") >= x).alias(f"acct_{x}dpd"), (F.col("dpd_ever") >= x).alias(f"acct_{x}dpd_ever")]
    bals = [F.when(F.col("dpd") >= x, F.col("balance")).otherwise(F.lit(0)).cast("decimal(38,9)").alias(f"bal_{x}dpd")
            for x in PANEL_THRESHOLDS]
    borrower = F.when(F.col("start_date") <= F.date_add("_first_start", 30), F.lit("NEW")).otherwise(F.lit("REPEAT"))
    return joined.select("deal_reference", "business_date", "lfs_customer_id", "dpd", "dpd_ever", *cols, *bals,
                         borrower.alias("borrower_type"), "loan_status", "mob", "start_date")


def vintage_curves(vintage: DataFrame, default_dpd: int = 30) -> DataFrame:
    """Per start-month cohort and MOB: cohort size, loans observed, default rate and status counts."""
    panel = delinquency_panel(vintage).withColumn("cohort", month_label("start_date"))
    sizes = panel.select("cohort", "deal_reference").distinct().groupBy("cohort").agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_size")
    )
    per_loan = panel.groupBy("cohort", "mob", "deal_reference").agg(
        F.max((F.col("dpd_ever") > default_dpd).cast("int")).alias("_def"),
        F.max((F.col("loan_status") == "ACTIVE").cast("int")).alias("_act"),
        F.max((F.col("loan_status") == "CLOSED").cast("int")).alias("_paid"),
        F.max((F.col("loan_status") == "WO").cast("int")).alias("_wo"),
    )
    agg = per_loan.groupBy("cohort", "mob").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans_observed"),
        F.sum("_def").cast("bigint").alias("defaulted"),
        F.sum("_act").cast("bigint").alias("active"),
        F.sum("_paid").cast("bigint").alias("paid"),
        F.sum("_wo").cast("bigint").alias("written_off"),
    )
    out = agg.join(sizes, ["cohort"], "left")
    return out.select("cohort", "mob", "cohort_size", "loans_observed", "defaulted",
                      pct("defaulted", "cohort_size").alias("default_rate_pct"), "active", "paid", "written_off")


def bucket_transitions(vintage: DataFrame, *columns: str) -> DataFrame:
    """Each active loan at a month-end with its DPD bucket and its state a month later; ``columns`` of the earlier row stay."""
    rows = current_vintage(vintage, "loan_status", "dpd", *columns).where(is_month_end("business_date"))
    last = rows.agg(F.max("business_date").alias("_last"))
    frm = rows.where(F.col("loan_status") == "ACTIVE").select(
        "deal_reference", "business_date", dpd_buckets().alias("from_bucket"), *columns
    ).crossJoin(F.broadcast(last)).where(F.col("business_date") < F.col("_last"))
    nxt = rows.select(
        "deal_reference", F.last_day(F.add_months("business_date", -1)).alias("business_date"),
        F.when(F.col("loan_status") == "WO", F.lit("WO")).when(F.col("loan_status") == "CLOSED", F.lit("closed"))
        .otherwise(dpd_buckets().cast("string")).alias("to_state"),
    )
    return frm.join(nxt, ["deal_reference", "business_date"], "left").withColumn(
        "to_state", F.coalesce("to_state", F.lit("exit"))
    )


def flow_rate_matrix(vintage: DataFrame) -> DataFrame:
    """Month-to-month transitions from an active DPD bucket to the next month-end state."""
    counts = bucket_transitions(vintage).groupBy(month_label("business_date").alias("from_month"), "from_bucket", "to_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans")
    )
    return counts.withColumn(
        "share_pct", pct("loans", F.sum("loans").over(Window.partitionBy("from_month", "from_bucket")))
    )


def flow_rate_by_product(vintage: DataFrame) -> DataFrame:
    """Month-to-month transitions per deal type, with the balance that moved."""
    dims = ["from_month", "deal_type", "from_bucket"]
    counts = bucket_transitions(vintage, "deal_type", "outstanding_balance").withColumn("from_month", month_label("business_date")).groupBy(
        *dims, "to_state").agg(F.count(F.lit(1)).cast("bigint").alias("loans"), (-F.sum("outstanding_balance")).alias("balance"))
    share = pct("loans", F.sum("loans").over(Window.partitionBy(*dims)))
    return counts.select(*dims, "to_state", "loans", share.alias("share_pct"), "balance")


def npl_forecast(vintage: DataFrame, months: int = 12) -> DataFrame:
    """Balance per deal type and DPD bucket for the coming months, from the latest month-end and past roll rates.

    Balances and roll shares of a deal type are one array of eight and one of eight by eight, so all
    months are computed inside one row per deal type.  A bucket without past balance keeps its balance.
    """
    buckets = range(len(DPD_BUCKET_EDGES) + 1)
    each = F.array(*[F.lit(b) for b in buckets])

    def amounts(place: str) -> list:
        return [F.coalesce(-F.sum(F.when(F.col(place) == b, F.col("outstanding_balance"))), F.lit(0)).cast("double") for b in buckets]

    ends = active_rows(vintage).where(is_month_end("business_date"))
    last = vintage.where(is_month_end("business_date")).agg(F.max("business_date").alias("business_date"))
    start = ends.join(F.broadcast(last), ["business_date"]).withColumn("_bucket", dpd_buckets()).groupBy("deal_type").agg(F.array(*amounts("_bucket")).alias("start"))
    moved = bucket_transitions(vintage, "deal_type", "outstanding_balance").withColumn("_to", F.col("to_state").try_cast("int"))
    shares = moved.groupBy("deal_type", "from_bucket").agg(
        (-F.sum("outstanding_balance")).cast("double").alias("_all"), F.array(*amounts("_to")).alias("_parts")
    ).where(F.col("_all") != 0).withColumn("shares", F.transform("_parts", lambda part: part / F.col("_all")))
    rolls = shares.groupBy(F.col("deal_type").alias("_type")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("from_bucket").cast("int"), "shares"))).alias("known"))
    kept = lambda b: F.transform(each, lambda c: F.when(c == b, F.lit(1.0)).otherwise(F.lit(0.0)))
    joined = start.join(rolls, F.col("deal_type").eqNullSafe(F.col("_type")), "left").withColumn(
        "roll", F.transform(each, lambda b: F.coalesce(F.try_element_at("known", b), kept(b))))

    def rolled(state):
        return F.transform(each, lambda c: F.aggregate(each, F.lit(0.0), lambda total, b: total + F.get(state, b) * F.get(F.get("roll", b), c)))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(months)), F.array("start"), lambda done, _: F.concat(done, F.array(rolled(F.element_at(done, -1)))))
    by_month = joined.select("deal_type", F.posexplode(path).alias("months_ahead", "balances"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    ratio = pct(total(F.slice("balances", 5, len(buckets))), total(F.col("balances")))
    return by_month.withColumn("npl_ratio_pct", ratio).select(
        "deal_type", F.col("months_ahead").cast("bigint").alias("months_ahead"), F.posexplode("balances").alias("dpd_bucket", "balance"), "npl_ratio_pct"
    ).withColumn("dpd_bucket", F.col("dpd_bucket").cast("bigint"))


def portfolio_risk_pack(vintage: DataFrame) -> DataFrame:
    """Per date and deal type: active balance, NPL (over 90 days past due), provision coverage, and the month's write-offs."""
    rows = current_vintage(vintage, "deal_type", "loan_status", "dpd", "outstanding_balance", "ckpn_drawn", "ckpn_undrawn", "writeoff_date",
                           "principal_wo", "interest_wo", "ytd_recovery")
    active = F.col("loan_status") == "ACTIVE"
    written_off = month_start("writeoff_date") == month_start("business_date")

    def total(amount: str, when=None):
        return F.coalesce(F.sum(F.col(amount) if when is None else F.when(when, F.col(amount))), F.lit(0)).cast("decimal(38,9)")

    agg = rows.groupBy("business_date", "deal_type").agg(
        count_if(active).alias("active_loans"), (-total("outstanding_balance", active)).alias("balance"),
        (-total("outstanding_balance", active & (F.col("dpd") > 90))).alias("npl_balance"),
        money_sum(total("ckpn_drawn"), total("ckpn_undrawn")).alias("provision"),
        (-money_sum(total("principal_wo", written_off), total("interest_wo", written_off))).alias("wo_amount"),
        total("ytd_recovery", written_off).alias("recovery"),
    )
    return agg.select("business_date", "deal_type", "active_loans", "balance", "npl_balance", pct("npl_balance", "balance").alias("npl_ratio_pct"),
                      "provision", pct("provision", "npl_balance").alias("coverage_pct"), "wo_amount", "recovery")


def npl_ratio(vintage: DataFrame) -> DataFrame:
    """Balance in collectability grades 3-5 over total active balance per date and deal type."""
    rows = active_rows(vintage).withColumn("_grade", collectability_grade()).withColumn("_bal", -F.col("outstanding_balance"))
    npl = F.col("_grade") >= 3
    agg = rows.groupBy("business_date", "deal_type").agg(
        F.sum("_bal").alias("total_balance"),
        F.sum(F.when(npl, F.col("_bal")).otherwise(F.lit(0))).alias("npl_balance"),
        count_if(npl).alias("npl_loans"),
    )
    return agg.select("business_date", "deal_type", "total_balance", "npl_balance",
                      pct("npl_balance", "total_balance").alias("npl_ratio_pct"), "npl_loans")


def loan_to_deposit(vintage: DataFrame, balances: DataFrame) -> DataFrame:
    """Active loan balance over rupiah savings and time deposits on dates present in both tables."""
    loans = active_rows(vintage).groupBy(F.col("business_date").alias("date")).agg(
        (-F.sum("outstanding_balance")).alias("loans")
    )
    deposits = balances.distinct().where(
        F.col("account_type").isin("SAVINGS", "TIME_DEPOSIT") & (F.col("currency_code") == "IDR")
    ).groupBy(F.col("full_date").alias("date")).agg(F.sum("total_balance").alias("deposits"))
    vint_dates = vintage.select(F.col("business_date").alias("date")).distinct()
    bal_dates = balances.select(F.col("full_date").alias("date")).distinct()
    dates = vint_dates.join(bal_dates, ["date"], "inner")
    out = dates.join(loans, ["date"], "left").join(deposits, ["date"], "left")
    return out.select("date", "loans", "deposits", pct("loans", "deposits").alias("ldr_pct"))


def facility_profile(facilities: DataFrame) -> DataFrame:
    """Per facility type at each facility's latest snapshot: count, mean limit and use, active, mean tenor."""
    latest = top_row(facilities.distinct(), ["facility_reference"], [desc("business_date")])
    tenor = F.datediff("maturity_date", "start_date").cast("double")
    agg = latest.groupBy("facility_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("facilities"),
        F.avg(F.col("plafond").cast("double")).alias("mean_plafond"),
        F.avg((F.col("plafond") - F.col("unused_amount")).cast("double")).alias("mean_used"),
        count_if(F.col("status") == "ACTIVE").alias("active"),
        F.avg(tenor).alias("mean_tenor_days"),
    )
    return agg.withColumn("mean_tenor_months", F.col("mean_tenor_days") / 30.0)


def borrower_summary(vintage: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per lending customer: loans by status, limit statistics, outstanding, facility utilisation, worst DPD."""
    cur = current_vintage(vintage)
    latest = top_row(cur.select("deal_reference", "lfs_customer_id", "business_date", "loaded_at", "loan_status",
                                "plafond", "outstanding_balance"),
                     ["deal_reference"], [desc("business_date"), desc("loaded_at")])
    per_cust = latest.groupBy("lfs_customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        count_if(F.col("loan_status") == "ACTIVE").alias("active_loans"),
        count_if(F.col("loan_status") == "CLOSED").alias("closed_loans"),
        count_if(F.col("loan_status") == "WO").alias("wo_loans"),
        F.min("plafond").alias("min_plafond"),
        F.max("plafond").alias("max_plafond"),
        F.avg(F.col("plafond").cast("double")).alias("mean_plafond"),
        F.sum("plafond").alias("sum_plafond"),
        (-F.sum("outstanding_balance")).alias("outstanding"),
    )
    worst = cur.groupBy("lfs_customer_id").agg(F.max("dpd").alias("worst_dpd_ever"))
    fac_latest = top_row(facilities.distinct().select("facility_reference", "cif", "business_date", "plafond"),
                         ["facility_reference"], [desc("business_date")])
    limits = fac_latest.groupBy(F.col("cif").alias("lfs_customer_id")).agg(F.sum("plafond").alias("facility_limit"))
    out = per_cust.join(limits, ["lfs_customer_id"], "left").join(worst, ["lfs_customer_id"], "left")
    return out.select("lfs_customer_id", "loans", "active_loans", "closed_loans", "wo_loans", "min_plafond",
                      "max_plafond", "mean_plafond", "sum_plafond", "outstanding", "facility_limit",
                      safe_ratio("outstanding", "facility_limit").alias("utilisation"), "worst_dpd_ever")


# ---------------------------------------------------------------- table-folder entry points


def build_dpd_bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    return dpd_bucket_counts(LendingData(spark, root).vintage)


def build_facility_loan_rollup(spark: SparkSession, root: str) -> DataFrame:
    return facility_loan_rollup(LendingData(spark, root).vintage).select(*ROLLUP_COLUMNS)


def build_writeoff_recovery(spark: SparkSession, root: str) -> DataFrame:
    return writeoff_recovery(LendingData(spark, root).vintage)


def build_provision_volume(spark: SparkSession, root: str) -> DataFrame:
    return provision_volume(LendingData(spark, root).vintage)


def build_cost_of_credit_mart(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    built = cost_of_credit_mart(d.facilities, d.vintage, d.customers)
    return write_stage(spark, "cost_of_credit_mart", built, partition_by=["business_date"], check=_check_facility_dates).select(*built.columns)


def _check_facility_dates(mart: DataFrame) -> None:
    dup = mart.groupBy("facility_reference", "business_date").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise AssertionError(f"cost-of-credit mart repeats a facility and date: {dup[0].asDict()}")


def build_portfolio_risk_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the risk marts and the monthly risk pack from everything loaded so far.

    The cost-of-credit mart is checked first; when it fails, all previous tables stay current.
    """
    vintage = LendingData(spark, root).vintage
    build_cost_of_credit_mart(spark, root)
    write_stage(spark, "vintage_curves", vintage_curves(vintage))
    write_stage(spark, "flow_rate_matrix", flow_rate_matrix(vintage))
    return write_stage(spark, "portfolio_risk_pack", portfolio_risk_pack(vintage))


def build_flow_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    return flow_rate_by_product(LendingData(spark, root).vintage)


def build_npl_forecast(spark: SparkSession, root: str) -> DataFrame:
    return npl_forecast(LendingData(spark, root).vintage)


def build_delinquency_panel(spark: SparkSession, root: str) -> DataFrame:
    return delinquency_panel(LendingData(spark, root).vintage).drop("loan_status", "mob", "start_date")


def build_vintage_curves(spark: SparkSession, root: str) -> DataFrame:
    return vintage_curves(LendingData(spark, root).vintage)


def build_flow_rate_matrix(spark: SparkSession, root: str) -> DataFrame:
    return flow_rate_matrix(LendingData(spark, root).vintage)


def build_npl_ratio(spark: SparkSession, root: str) -> DataFrame:
    return npl_ratio(LendingData(spark, root).vintage)


def build_loan_to_deposit(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return loan_to_deposit(d.vintage, d.balances)


def build_facility_profile(spark: SparkSession, root: str) -> DataFrame:
    return facility_profile(LendingData(spark, root).facilities)


def build_borrower_summary(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return borrower_summary(d.vintage, d.facilities)
