"""Do early calls and read reminders help borrowers to make their first payment?

Collectors call the loans that they expect to fail, so plain payment rates of called and uncalled loans mislead.  Each
treated loan is compared with the untreated loan that was equally likely to be treated, judged by what was known when the loan started.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day_diff, month_diff, utc_date
from ..functions.text import loan_id_from_link
from ..operators.matching import nearest_match
from ..sources.store import StageStore, materialize
from ..sources.tables import LendingData
from . import stages
from .common import person_links
from .models import assembled, positive_probability

FACTS = ["log_limit", "days_to_due", "start_day", "risk_score", "log_balance", "months_known", "partner"]
REACH = 0.05


def facts_at_start(cohort: DataFrame, customers: DataFrame, lists: DataFrame) -> DataFrame:
    """What was known about each loan and its borrower on the day it started; null where nothing was.

    The borrower's balance and age as a customer come from the last month-end before the start, the risk score from the newest list up to the start.
    """
    links = person_links(customers)
    loans = cohort.select("deal_reference", "lfs_customer_id", "start_date", "first_due_date", "plafond")
    people = loans.join(links.withColumnRenamed("customer_id", "lfs_customer_id"), "lfs_customer_id").select(
        "deal_reference", "id_number", "start_date", F.last_day(F.add_months("start_date", -1)).alias("business_date"))
    records = customers.select("business_date", "customer_id", "id_number", "customer_source", "customer_start_date", "total_balance").distinct()
    known = people.join(records, ["id_number", "business_date"]).groupBy("deal_reference").agg(
        F.log1p(F.greatest(F.sum("total_balance").cast("double"), F.lit(0.0))).alias("log_balance"),
        F.max(month_diff("start_date", "customer_start_date")).cast("double").alias("months_known"),
        F.max((F.col("customer_source") == "PARTNER_WALLET").cast("double")).alias("partner"))
    scored = lists.where("ews_calibrated_score is not null").join(links, "customer_id").select("id_number", F.col("business_date").alias("_listed"), "ews_calibrated_score")
    newest = F.min(F.struct((-F.unix_date("_listed")).alias("age"), F.col("ews_calibrated_score").cast("double").alias("score")))
    scores = people.join(scored, "id_number").where(F.col("_listed") <= F.col("start_date")).groupBy("deal_reference").agg(newest["score"].alias("risk_score"))
    return loans.select(
        "deal_reference", F.log1p(F.greatest(F.col("plafond").cast("double"), F.lit(0.0))).alias("log_limit"),
        day_diff("first_due_date", "start_date").cast("double").alias("days_to_due"), F.dayofmonth("start_date").cast("double").alias("start_day"),
    ).join(known, "deal_reference", "left").join(scores, "deal_reference", "left").select("deal_reference", *FACTS)


def treated_loans(features: DataFrame, notifications: DataFrame) -> DataFrame:
    """Two rows per loan with a known first payment: was it called, and was a reminder read, before the due date?"""
    loans = features.where("flag_bad is not null").select("deal_reference", "due_date", "first_call_before_due", (1 - F.col("flag_bad")).cast("bigint").alias("paid"))
    reminders = notifications.select(loan_id_from_link("deep_link").alias("deal_reference"), utc_date("notification_created_at").alias("_sent"), utc_date("read_at").alias("_read"))
    read = reminders.join(loans.select("deal_reference", "due_date"), "deal_reference").where(
        (F.col("_sent") <= F.add_months("due_date", 1)) & (F.col("_read") < F.col("due_date"))).select("deal_reference").distinct()
    calls = loans.select(F.lit("calls").alias("treatment"), "deal_reference", F.col("first_call_before_due").isNotNull().cast("bigint").alias("treated"), "paid")
    reminded = loans.join(read.withColumn("_hit", F.lit(1)), "deal_reference", "left").select(
        F.lit("reminders").alias("treatment"), "deal_reference", F.coalesce("_hit", F.lit(0)).cast("bigint").alias("treated"), "paid")
    return calls.unionByName(reminded)


def with_propensity(loans: DataFrame) -> DataFrame:
    """``loans`` of one treatment with their fitted probability of being treated; a missing fact counts as 0 and is marked as missing."""
    share = loans.agg(F.avg("treated")).first()[0]
    if share is None or share in (0.0, 1.0):
        return loans.withColumn("propensity", F.lit(share).cast("double"))
    marked = loans.withColumns({f"_no_{f}": F.col(f).isNull().cast("double") for f in FACTS})
    data = materialize(assembled(marked, FACTS + [f"_no_{f}" for f in FACTS], 0.0).withColumn("label", F.col("treated").cast("double")))
    model = LogisticRegression(maxIter=100, regParam=0.001).fit(data)
    return model.transform(data).select(*loans.columns, positive_probability().alias("propensity"))


def matched_effect(loans: DataFrame, reach: float = REACH) -> DataFrame:
    """``loans`` (``treatment``, ``deal_reference``, ``treated``, ``paid``, ``propensity``) with each treated loan's match and the effect in points."""
    treated, others = loans.where("treated = 1"), loans.where("treated = 0")
    matched = nearest_match(treated, others, "treatment", "propensity", "deal_reference", reach).withColumnRenamed("match", "matched_reference")
    pairs = matched.join(others.select("treatment", F.col("deal_reference").alias("matched_reference"), F.col("paid").alias("_other")), ["treatment", "matched_reference"])
    effect = pairs.groupBy("treatment").agg((100 * (F.avg("paid") - F.avg("_other"))).alias("effect_pct"))
    return matched.unionByName(others, allowMissingColumns=True).join(F.broadcast(effect), "treatment", "left")


def likeness(loans: DataFrame, matched: DataFrame) -> DataFrame:
    """How alike treated and untreated loans are: per treatment and fact, the gap of the means in standard deviations, before and after matching."""
    used = matched.where("matched_reference is not null")
    times = used.select("treatment", "deal_reference").unionByName(used.select("treatment", F.col("matched_reference").alias("deal_reference"))).groupBy("treatment", "deal_reference").agg(F.count("*").alias("_times"))
    long = loans.join(times, ["treatment", "deal_reference"], "left").unpivot(["treatment", "treated", "_times"], FACTS, "fact", "_x").where("_x is not null")
    side = lambda which, value: F.when(F.col("treated") == which, value)
    mean = lambda which: F.avg(side(which, F.col("_x")))
    kept = lambda which: F.try_divide(F.sum(side(which, F.col("_x") * F.col("_times"))), F.sum(side(which, F.col("_times"))))
    spread = F.nullif(F.sqrt((F.var_pop(side(1, F.col("_x"))) + F.var_pop(side(0, F.col("_x")))) / 2), F.lit(0.0))
    return long.groupBy("treatment", "fact").agg(((mean(1) - mean(0)) / spread).alias("gap_before"), ((kept(1) - kept(0)) / spread).alias("gap_after"))


def build_matched_contact_effect(spark: SparkSession, root: str) -> DataFrame:
    """Match every contacted loan, store the likeness report as ``contact_likeness``, and return the matches with the effect."""
    data = LendingData(spark, root)
    facts = facts_at_start(stages.collection_cohort(spark, root), data.customers, data.lists)
    loans = materialize(treated_loans(stages.collection_features(spark, root), data.notifications).join(facts, "deal_reference", "left"))
    scored = with_propensity(loans.where("treatment = 'calls'")).unionByName(with_propensity(loans.where("treatment = 'reminders'")))
    scored = materialize(scored)
    result = materialize(matched_effect(scored.drop(*FACTS)))
    StageStore(spark).replace(stages.folder_table(root, "contact_likeness"), likeness(scored, result))
    return result.select("treatment", "deal_reference", "treated", "paid", "propensity", "matched_reference", "effect_pct")
