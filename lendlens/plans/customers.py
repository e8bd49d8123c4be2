"""Customers and funding: onboarding, identity across systems, balances, deposits, FX and transactions.

A person has one customer id per core system; only ``bank_customers.id_number``
links them.  Per-person lists (a person's system records, currencies held)
are bounded by the number of systems and currencies, so collecting them per
person is safe; anything per customer over time is aggregated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import is_month_end, lit_date, month_diff, month_first_day, month_label, month_last_day, month_start, week_start_monday, year_diff
from ..functions.numbers import band, count_if, money_sum, pct, safe_ratio
from ..operators.relational import asc, desc, global_row_number, top_row
from ..sources.tables import LendingData
from .common import newest_stated, person_links

REPORT_DATE = dt.date(2025, 12, 31)
# Exchange rates outside these exclusive bounds are treated as implausible.
RATE_LOW, RATE_HIGH = 1, 100_000
SYSTEMS = {"RETAIL_APP": "retail_id", "LENDING_CORE": "lending_id", "PARTNER_WALLET": "partner_id"}


def onboarding_summary(customers: DataFrame, month: str = "2025-06") -> DataFrame:
    """New active customers of a month by system, partner and week, with shares of the month's total."""
    first, last = month_first_day(month), month_last_day(month)
    in_month = customers.where(F.col("business_date").between(lit_date(first), lit_date(last)))
    last_date = in_month.agg(F.max("business_date").alias("business_date"))
    rows = in_month.join(F.broadcast(last_date), ["business_date"], "inner").where(
        (F.col("customer_status") == "ACTIVE") & F.col("customer_start_date").between(lit_date(first), lit_date(last))
    ).select("customer_id", "customer_source", F.coalesce("partner_name", F.lit("None")).alias("partner_name"),
             week_start_monday("customer_start_date").alias("week_start")).distinct()
    counts = rows.groupBy("customer_source", "partner_name", "week_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("new_active")
    )
    total = rows.agg(F.countDistinct("customer_id").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).withColumn("share_pct", pct("new_active", "_total")).drop("_total")


def province_norm(col: str = "province") -> Column:
    p = F.upper(F.trim(F.col(col)))
    return F.when(p.isNull() | (p == ""), F.lit("UNKNOWN")).otherwise(p)


def customer_segments(customers: DataFrame, date: dt.date = REPORT_DATE) -> DataFrame:
    """Distinct customers at a snapshot date by system, status and normalised province."""
    rows = customers.where(F.col("business_date") == lit_date(date)).select(
        "customer_id", "customer_source", F.coalesce("customer_status", F.lit("UNKNOWN")).alias("status"),
        province_norm().alias("province_norm"),
    ).distinct()
    return rows.groupBy("customer_source", "status", "province_norm").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )


# Lower edges of balance tiers T02 to T05; T00 is a balance of 0 or less, T01 one above 0.
BALANCE_TIER_EDGES = [100_000, 1_000_000, 10_000_000, 100_000_000]


def customers_by_balance_tier(customers: DataFrame, date: dt.date = REPORT_DATE, edges: Sequence[int] = BALANCE_TIER_EDGES) -> DataFrame:
    """Active customers and balances per core system and balance tier at a snapshot date, with shares of the system."""
    rows = customers.where((F.col("business_date") == lit_date(date)) & (F.col("customer_status") == "ACTIVE")).distinct()
    labels = [f"T{k:02d}" for k in range(1, len(edges) + 2)]
    tier = F.when(F.col("total_balance") <= 0, F.lit("T00")).otherwise(band("total_balance", edges, labels, right_closed=False))
    per_customer = rows.groupBy("customer_source", tier.alias("balance_tier"), "customer_id").agg(F.sum("total_balance").alias("balance"))
    agg = per_customer.groupBy("customer_source", "balance_tier").agg(
        F.count("customer_id").cast("bigint").alias("customers"), F.sum("balance").cast("decimal(38,9)").alias("balance"))
    return agg.withColumn("share_pct", pct("customers", F.sum("customers").over(Window.partitionBy("customer_source"))))


def persons_by_system_count(customers: DataFrame) -> DataFrame:
    """People onboarded in each month by the number of core systems they joined, with shares of the month."""
    rows = customers.where(
        is_month_end("business_date") & (F.col("customer_status") == "ACTIVE") & F.col("id_number").isNotNull()
        & (month_start("customer_start_date") == month_start("business_date"))
    )
    # A person has a handful of customer records, so the set stays small.
    persons = rows.groupBy(month_label("business_date").alias("onboarding_month"), "id_number").agg(
        F.size(F.collect_set("customer_source")).cast("bigint").alias("systems"), F.collect_set("customer_id").alias("ids"))
    agg = persons.select("onboarding_month", "systems", "id_number", F.explode_outer("ids").alias("customer_id")).groupBy("onboarding_month", "systems").agg(
        F.countDistinct("id_number").alias("persons"), F.countDistinct("customer_id").alias("customer_records"))
    return agg.withColumn("share_pct", pct("persons", F.sum("persons").over(Window.partitionBy("onboarding_month"))))


# Generations by birth year: label and last birth year.
GENERATION_EDGES = [1945, 1964, 1980, 1996, 2012]
GENERATION_LABELS = ["Silent", "Baby Boomer", "Gen X", "Millennial", "Gen Z", "Gen Alpha"]
# Provinces on the island of Java (upper-case, as normalised).
JAVA_PROVINCES = ["DKI JAKARTA", "JAWA BARAT", "JAWA TENGAH", "JAWA TIMUR", "DI YOGYAKARTA", "BANTEN"]
# Placeholder birth date used by source systems for "unknown".
UNKNOWN_BIRTH_DATE = dt.date(1900, 1, 1)


# First four digits of Indonesian mobile numbers by carrier.
CARRIER_PREFIXES = {
    "Telkomsel": ["0811", "0812", "0813", "0821", "0822", "0823", "0851", "0852", "0853"],
    "Indosat": ["0814", "0815", "0816", "0855", "0856", "0857", "0858"],
    "XL": ["0817", "0818", "0819", "0859", "0877", "0878"],
    "Axis": ["0831", "0832", "0833", "0838"],
    "Tri": ["0895", "0896", "0897", "0898", "0899"],
    "Smartfren": ["0881", "0882", "0883", "0884", "0885", "0886", "0887", "0888", "0889"],
}


def mobile_carrier(phone: Column) -> Column:
    """Carrier of a mobile number, written with 0, 62 or +62 and any spaces or dashes; ``Other`` for unknown prefixes, null without a number."""
    prefix = F.substring(F.regexp_replace(F.regexp_replace(phone, r"[^0-9*]", ""), "^62", "0"), 1, 4)
    carrier = F.when(prefix == "", F.lit(None).cast("string"))
    for name, prefixes in CARRIER_PREFIXES.items():
        carrier = carrier.when(prefix.isin(prefixes), F.lit(name))
    return carrier.when(phone.isNotNull(), F.lit("Other"))


def customer_attributes(customers: DataFrame, as_of: dt.date = REPORT_DATE, profiles: DataFrame | None = None) -> DataFrame:
    """Derived attributes per customer on the latest snapshot: age, generation, tenure, region flags and mobile carrier.

    Birth dates that are null or the 1900-01-01 placeholder give no age or
    generation.  The carrier is that of the newest stated phone number, ``Unknown`` without one.
    """
    latest = top_row(customers.where(F.col("business_date") <= lit_date(as_of)).distinct(), ["customer_id"],
                     [desc("business_date")])
    dob = F.when(F.col("date_of_birth") != lit_date(UNKNOWN_BIRTH_DATE), F.col("date_of_birth"))
    prov = province_norm()
    attributes = latest.select(
        "customer_id", "customer_source", "id_number",
        year_diff(lit_date(as_of), dob).alias("age"),
        band(F.year(dob), GENERATION_EDGES, GENERATION_LABELS, right_closed=True, null_label="Unknown").alias("generation"),
        month_diff(lit_date(as_of), "customer_start_date").alias("months_since_onboarding"),
        prov.alias("province_norm"),
        (prov == "DKI JAKARTA").alias("is_jakarta"),
        prov.isin(*JAVA_PROVINCES).alias("is_java"),
        (prov == "UNKNOWN").alias("is_region_unknown"),
    )
    if profiles is None:
        return attributes.withColumn("mobile_carrier", F.lit("Unknown"))
    carriers = newest_stated(profiles.where(F.col("updated_at") < lit_date(as_of + dt.timedelta(days=1))), mobile_carrier(F.col("phone_number")), "mobile_carrier")
    return attributes.join(carriers, "customer_id", "left").withColumn("mobile_carrier", F.coalesce("mobile_carrier", F.lit("Unknown")))


def identity_crosswalk(customers: DataFrame) -> DataFrame:
    """One row per person with their id in each core system and the number of systems."""
    rows = customers.where(F.col("id_number").isNotNull())
    agg = rows.groupBy("id_number").agg(*[
        F.max(F.when(F.col("customer_source") == src, F.col("customer_id"))).alias(name) for src, name in SYSTEMS.items()
    ])
    systems = sum((F.when(F.col(n).isNotNull(), 1).otherwise(0) for n in SYSTEMS.values()), F.lit(0))
    return agg.withColumn("systems", systems.cast("bigint"))


def identity_registry(customers: DataFrame) -> DataFrame:
    """Per person: sorted system records, first onboarding date, number of systems and latest total balance."""
    latest = top_row(
        customers.where(F.col("id_number").isNotNull()).select(
            "id_number", "customer_id", "business_date", "customer_source", "customer_start_date", "total_balance"
        ),
        ["id_number", "customer_id"], [desc("business_date")],
    )
    rec = F.struct(F.col("customer_start_date"), F.col("customer_source"), F.col("customer_id"))
    agg = latest.groupBy("id_number").agg(
        F.array_sort(F.collect_list(rec)).alias("_recs"),
        F.min("customer_start_date").alias("first_start_date"),
        F.countDistinct("customer_source").cast("bigint").alias("systems"),
        F.sum("total_balance").alias("total_balance"),
    )
    records = F.transform("_recs", lambda r: F.struct(
        r["customer_source"].alias("customer_source"), r["customer_id"].alias("customer_id"),
        r["customer_start_date"].alias("customer_start_date"),
    ))
    return agg.select("id_number", records.alias("records"), "first_start_date", "systems", "total_balance")


def platform_paths(registry: DataFrame) -> DataFrame:
    """Order in which people joined the systems: persons, mean balance and mean days first to last join."""
    path = F.array_join(F.transform("records", lambda r: r["customer_source"]), " > ")
    starts = F.transform("records", lambda r: r["customer_start_date"])
    span = F.datediff(F.array_max(starts), F.array_min(starts))
    return registry.groupBy(path.alias("path")).agg(
        F.count(F.lit(1)).cast("bigint").alias("persons"),
        F.avg(F.col("total_balance").cast("double")).alias("mean_balance"),
        F.avg(span.cast("double")).alias("mean_days_first_to_last"),
    )


def balance_history(balances: DataFrame, customers: DataFrame) -> DataFrame:
    """Per account and day: balance, previous recorded balance, change and days since onboarding."""
    rows = balances.distinct().select("account_number", "full_date", "customer_id", F.col("total_balance").alias("balance"))
    w = Window.partitionBy("account_number").orderBy("full_date")
    onboard = customers.groupBy("customer_id").agg(F.min("customer_start_date").alias("_start"))
    out = rows.withColumn("prev_balance", F.lag("balance").over(w)).join(onboard, ["customer_id"], "left")
    return out.select("account_number", "full_date", "customer_id", "balance", "prev_balance",
                      money_sum("balance", -F.col("prev_balance")).alias("change"),
                      F.datediff("full_date", "_start").cast("bigint").alias("days_since_onboarding"))


def customer_360(customers: DataFrame, balances: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per retail customer: accounts, rupiah and deposit balances, debits and credits; children summed first."""
    base = customers.where(F.col("customer_source") == "RETAIL_APP").select("customer_id").distinct()
    bal = balances.distinct()
    latest = bal.agg(F.max("full_date").alias("full_date"))
    accounts = bal.select("customer_id", "account_number").distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts")
    )
    on_latest = bal.join(F.broadcast(latest), ["full_date"], "inner").groupBy("customer_id").agg(
        F.sum(F.when(F.col("currency_code") == "IDR", F.col("total_balance"))).alias("idr_balance"),
        F.sum(F.when(F.col("account_type") == "TIME_DEPOSIT", F.col("total_balance"))).alias("deposit_balance"),
    )
    flag = F.upper(F.col("debit_credit_flag"))
    txn = transactions.groupBy("customer_id").agg(
        count_if(flag == "D").alias("debit_count"),
        F.sum(F.when(flag == "D", F.col("transaction_amount"))).alias("debit_amount"),
        count_if(flag == "C").alias("credit_count"),
        F.sum(F.when(flag == "C", F.col("transaction_amount"))).alias("credit_amount"),
    )
    out = base.join(accounts, ["customer_id"], "left").join(on_latest, ["customer_id"], "left").join(txn, ["customer_id"], "left")
    return out.select(
        "customer_id", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"), "idr_balance",
        "deposit_balance", F.coalesce("debit_count", F.lit(0)).cast("bigint").alias("debit_count"), "debit_amount",
        F.coalesce("credit_count", F.lit(0)).cast("bigint").alias("credit_count"), "credit_amount",
    )


def funding_matrix(balances: DataFrame, date: dt.date = REPORT_DATE) -> DataFrame:
    """Accounts, customers and positive balances per account type and system at a date, with 'ALL' totals."""
    rows = balances.where(F.col("full_date") == lit_date(date)).distinct()
    agg = rows.cube("account_type", "customer_source").agg(
        F.countDistinct("account_number").cast("bigint").alias("accounts"),
        F.countDistinct("customer_id").cast("bigint").alias("customers"),
        F.sum(F.when(F.col("total_balance") > 0, F.col("total_balance"))).alias("positive_balance"),
        F.grouping("account_type").alias("_gt"),
        F.grouping("customer_source").alias("_gs"),
    )
    return agg.select(
        F.when(F.col("_gt") == 1, F.lit("ALL")).otherwise(F.col("account_type")).alias("account_type"),
        F.when(F.col("_gs") == 1, F.lit("ALL")).otherwise(F.col("customer_source")).alias("customer_source"),
        "accounts", "customers", F.coalesce("positive_balance", F.lit(0).cast("decimal(38,9)")).alias("positive_balance"),
    )


def currency_mix(balances: DataFrame, date: dt.date = REPORT_DATE, list_limit: int = 5) -> DataFrame:
    """Savings accounts at a date per currency: accounts, customers, balance, share and multi-currency holders."""
    rows = balances.where((F.col("full_date") == lit_date(date)) & (F.col("account_type") == "SAVINGS")).distinct()
    held = rows.groupBy("customer_id").agg(F.array_sort(F.collect_set("currency_code")).alias("_held"))
    per_currency = rows.groupBy("currency_code").agg(
        F.countDistinct("account_number").cast("bigint").alias("accounts"),
        F.countDistinct("customer_id").cast("bigint").alias("customers"),
        F.sum("total_balance").alias("balance"),
    )
    multi = held.where(F.size("_held") >= 2)
    multi_long = multi.select("customer_id", "_held", F.explode("_held").alias("currency_code"))
    multi_agg = multi_long.groupBy("currency_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("multi_currency_customers"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_held")))).alias("_codes"),
    )
    out = per_currency.join(multi_agg, ["currency_code"], "left")
    total = F.sum("accounts").over(Window.partitionBy())
    return out.select(
        "currency_code", "accounts", "customers", "balance", pct("accounts", total).alias("account_share_pct"),
        F.coalesce("multi_currency_customers", F.lit(0)).cast("bigint").alias("multi_currency_customers"),
        F.array_join(F.slice(F.col("_codes"), 1, list_limit), ",").alias("currencies_listed"),
    )


def product_holding(balances: DataFrame, customers: DataFrame, date: dt.date = REPORT_DATE) -> DataFrame:
    """Products held per person at a date, holding tier and a global rank to find the top holders."""
    links = person_links(customers).groupBy("customer_id").agg(F.max("id_number").alias("id_number"))
    rows = balances.where(F.col("full_date") == lit_date(date)).distinct().join(links, ["customer_id"], "left").withColumn(
        "person", F.coalesce("id_number", "customer_id")
    )
    per_person = rows.groupBy("person").agg(
        F.countDistinct(F.when(F.col("total_balance") != 0, F.col("account_category"))).cast("bigint").alias("products"),
        F.sum(F.when(F.col("currency_code") == "IDR", F.col("total_balance"))).alias("idr_balance"),
    )
    tiered = per_person.withColumn("tier", band("products", [2, 4], ["1-2", "3-4", "5+"], right_closed=True))
    return global_row_number(tiered, [desc("products"), desc("idr_balance"), asc("person")], "rank").select(
        "person", "products", "tier", "idr_balance", "rank"
    )


def plausible_rates(transactions: DataFrame) -> DataFrame:
    rate = F.col("exchange_rate")
    return transactions.where(
        F.col("non_idr_transaction_amount_currency").isNotNull()
        & (F.col("non_idr_transaction_amount_currency") != "IDR")
        & (rate > RATE_LOW) & (rate < RATE_HIGH)
    ).withColumnRenamed("non_idr_transaction_amount_currency", "currency")


def fx_daily_rates(transactions: DataFrame, as_of: dt.date = REPORT_DATE, days: int = 30) -> DataFrame:
    """Daily mean, min and max plausible rate per currency over the ``days`` days ending on as_of."""
    rows = plausible_rates(transactions).where(
        F.col("transaction_date").between(lit_date(as_of - dt.timedelta(days=days - 1)), lit_date(as_of))
    )
    return rows.groupBy("currency", "transaction_date").agg(
        F.avg(F.col("exchange_rate").cast("double")).alias("mean_rate"),
        F.min("exchange_rate").alias("min_rate"),
        F.max("exchange_rate").alias("max_rate"),
        F.count(F.lit(1)).cast("bigint").alias("txns"),
    )


def latest_rates(transactions: DataFrame, date: dt.date = REPORT_DATE) -> DataFrame:
    """Per currency: the plausible rate of the newest transaction up to the end of ``date`` (smallest id on ties)."""
    end = F.lit(dt.datetime.combine(date + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    rows = plausible_rates(transactions).where(F.col("transaction_datetime") < end)
    pick = F.min(F.struct((-F.unix_micros(F.col("transaction_datetime").cast("timestamp"))).alias("t"),
                          F.col("transaction_id").alias("i"), F.col("exchange_rate").alias("r")))
    return rows.groupBy(F.col("currency").alias("currency_code")).agg(pick["r"].alias("rate"))


def fx_convert_balances(balances: DataFrame, transactions: DataFrame, date: dt.date = REPORT_DATE) -> DataFrame:
    """Foreign-currency balances at a date converted to rupiah at each currency's newest plausible rate."""
    rows = balances.where((F.col("full_date") == lit_date(date)) & (F.col("currency_code") != "IDR")).distinct()
    agg = rows.groupBy("currency_code", "customer_source").agg(
        F.countDistinct("account_number").cast("bigint").alias("accounts"),
        F.sum("total_balance").alias("foreign_balance"),
    )
    out = agg.join(latest_rates(transactions, date), ["currency_code"], "left")
    return out.withColumn("idr_equivalent", (F.col("foreign_balance") * F.col("rate")).cast("decimal(38,9)"))


def deposit_performance(balances: DataFrame, date: dt.date = REPORT_DATE) -> DataFrame:
    """Time deposits at a date per product: accounts, balance, weighted rate, tenor, rollover and early redemption."""
    rows = balances.where((F.col("full_date") == lit_date(date)) & (F.col("account_type") == "TIME_DEPOSIT")).distinct()
    has_rate = F.col("interest_rate").isNotNull()
    bal = F.col("total_balance").cast("double")
    agg = rows.groupBy("product_subtype").agg(
        F.countDistinct("account_number").cast("bigint").alias("accounts"),
        F.sum("total_balance").alias("balance"),
        F.sum(F.when(has_rate, F.col("interest_rate").cast("double") * bal)).alias("_rb"),
        F.sum(F.when(has_rate, bal)).alias("_b"),
        F.avg(F.col("tenor").cast("double")).alias("mean_tenor"),
        pct(count_if(F.col("automatic_rollover").isin("ARO", "ARO+")), F.count(F.lit(1))).alias("rollover_pct"),
        pct(count_if(F.col("is_early_redemption")), F.count("is_early_redemption")).alias("early_redemption_pct"),
    )
    return agg.select("product_subtype", "accounts", "balance", safe_ratio("_rb", "_b").alias("weighted_rate"),
                      "mean_tenor", "rollover_pct", "early_redemption_pct")


def transaction_patterns(transactions: DataFrame) -> DataFrame:
    """Per category: transactions, users, amount, weekday business-hour and weekend counts (local time)."""
    hour = F.hour("transaction_datetime")
    weekday = ~F.dayofweek(F.to_date("transaction_datetime")).isin(1, 7)
    rows = transactions.withColumn("category", F.coalesce("transaction_category", F.lit("UNKNOWN")))
    per_user = rows.groupBy("category", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("transaction_amount").alias("_a"),
        count_if(hour.between(8, 16) & weekday).alias("_bh"),
        count_if(F.dayofweek("transaction_date").isin(1, 7)).alias("_we"),
    )
    return per_user.groupBy("category").agg(
        F.sum("_n").cast("bigint").alias("txns"), F.count(F.lit(1)).cast("bigint").alias("users"),
        F.sum("_a").alias("amount"), F.sum("_bh").cast("bigint").alias("business_hour_txns"),
        F.sum("_we").cast("bigint").alias("weekend_txns"),
    )


def balance_reconciliation(balances: DataFrame, transactions: DataFrame, start: dt.date = dt.date(2025, 12, 22),
                           end: dt.date = REPORT_DATE) -> DataFrame:
    """Rupiah savings accounts: balance change between two dates against net posted transactions between them."""
    rows = balances.where((F.col("account_type") == "SAVINGS") & (F.col("currency_code") == "IDR")
                          & F.col("full_date").isin(lit_date(start), lit_date(end))).distinct()
    bal = rows.groupBy("account_number").agg(
        F.sum(F.when(F.col("full_date") == lit_date(start), F.col("total_balance"))).alias("start_balance"),
        F.sum(F.when(F.col("full_date") == lit_date(end), F.col("total_balance"))).alias("end_balance"),
    )
    flag = F.upper(F.col("debit_credit_flag"))
    signed = F.when(flag == "C", F.col("transaction_amount")).when(flag == "D", -F.col("transaction_amount"))
    txn = transactions.where(F.col("transaction_date") > lit_date(start)).where(
        F.col("transaction_date") <= lit_date(end)
    ).groupBy("account_number").agg(F.sum(signed).alias("_net"))
    out = bal.join(txn, ["account_number"], "left")
    zero = F.lit(0).cast("decimal(38,9)")
    change = money_sum(F.coalesce("end_balance", zero), -F.coalesce("start_balance", zero))
    net = F.coalesce("_net", zero)
    return out.select("account_number", "start_balance", "end_balance", change.alias("balance_change"),
                      net.cast("decimal(38,9)").alias("net_txn"), money_sum(change, -net).alias("difference"),
                      (change == net).alias("matched"))


# ---------------------------------------------------------------- table-folder entry points


def build_onboarding_summary(spark: SparkSession, root: str) -> DataFrame:
    return onboarding_summary(LendingData(spark, root).customers)


def build_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return customer_segments(LendingData(spark, root).customers)


def build_customers_by_balance_tier(spark: SparkSession, root: str) -> DataFrame:
    return customers_by_balance_tier(LendingData(spark, root).customers)


def build_persons_by_system_count(spark: SparkSession, root: str) -> DataFrame:
    return persons_by_system_count(LendingData(spark, root).customers)


def build_customer_attributes(spark: SparkSession, root: str) -> DataFrame:
    data = LendingData(spark, root)
    return customer_attributes(data.customers, profiles=data.profiles)


def build_identity_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return identity_crosswalk(LendingData(spark, root).customers)


def build_identity_registry(spark: SparkSession, root: str) -> DataFrame:
    return identity_registry(LendingData(spark, root).customers)


def build_platform_paths(spark: SparkSession, root: str) -> DataFrame:
    return platform_paths(identity_registry(LendingData(spark, root).customers))


def build_balance_history(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return balance_history(d.balances, d.customers)


def build_customer_360(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return customer_360(d.customers, d.balances, d.transactions)


def build_funding_matrix(spark: SparkSession, root: str) -> DataFrame:
    return funding_matrix(LendingData(spark, root).balances)


def build_currency_mix(spark: SparkSession, root: str) -> DataFrame:
    return currency_mix(LendingData(spark, root).balances)


def build_product_holding(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return product_holding(d.balances, d.customers)


def build_fx_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    return fx_daily_rates(LendingData(spark, root).transactions)


def build_fx_convert_balances(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return fx_convert_balances(d.balances, d.transactions)


def build_deposit_performance(spark: SparkSession, root: str) -> DataFrame:
    return deposit_performance(LendingData(spark, root).balances)


def build_transaction_patterns(spark: SparkSession, root: str) -> DataFrame:
    return transaction_patterns(LendingData(spark, root).transactions)


def build_balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    d = LendingData(spark, root)
    return balance_reconciliation(d.balances, d.transactions)
