"""Readers for the lending tables of one data folder.

``LendingData(spark, root)`` opens ``<root>/<table>.parquet`` lazily with the
declared schema of each table.  Nothing is read until a job touches a table,
and Catalyst pushes each job's filters and column selection into the Parquet
scan, so a job that needs two columns of a wide table reads two columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: every date derived from an instant is a UTC date."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one lending table from ``root`` with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class LendingData:
    """Lazy handles on the lending tables of a data folder."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def offers(self) -> DataFrame:
        return self.table("loan_offers")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("bank_customers")

    @cached_property
    def lists(self) -> DataFrame:
        return self.table("eligibility_lists")

    @cached_property
    def facilities(self) -> DataFrame:
        return self.table("loan_facilities")

    @cached_property
    def vintage(self) -> DataFrame:
        return self.table("loan_vintage")

    @cached_property
    def calls(self) -> DataFrame:
        return self.table("collection_calls")

    @cached_property
    def notifications(self) -> DataFrame:
        return self.table("notifications")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("app_events")

    @cached_property
    def messages(self) -> DataFrame:
        return self.table("campaign_messages")

    @cached_property
    def scores(self) -> DataFrame:
        return self.table("model_scores")

    @cached_property
    def balances(self) -> DataFrame:
        return self.table("account_balances")

    @cached_property
    def profiles(self) -> DataFrame:
        return self.table("customer_profiles")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.table("bank_transactions")
