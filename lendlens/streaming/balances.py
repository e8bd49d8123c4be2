"""Streaming current balance per customer and currency.

Closing-balance snapshots arrive one day at a time.  Each micro-batch is
reduced to one balance per account and day (repeated rows collapse, distinct
rows of one account and day are summed) and stored; stored days are merged into a per-account state that
keeps each account's newest day.  An account missing from later days keeps its
last balance.

Accounts are dealt to buckets.  A merge rewrites the buckets it touches, and next to
each bucket's state the sums of its customers; the result adds those sums.  State and sums are published together with the
batches they include, so nothing is lost or counted twice after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.relational import desc, top_row
from ..sources.schemas import SCHEMAS
from .activity import data_batches_only
from .parts import MERGE_AFTER, PartTables

STATE_COLUMNS = ["account_number", "customer_id", "currency_code", "full_date", "balance"]


def account_day_balances(rows: DataFrame) -> DataFrame:
    """One balance per account and day: repeats collapse, distinct rows are summed."""
    return rows.distinct().groupBy("account_number", "full_date").agg(
        F.max("customer_id").alias("customer_id"), F.max("currency_code").alias("currency_code"),
        F.sum("total_balance").alias("balance"),
    )


def merge_account_state(state: DataFrame | None, day_balances: DataFrame) -> DataFrame:
    """Keep each account's newest day across the stored state and the new balances."""
    latest = top_row(day_balances.select(*STATE_COLUMNS), ["account_number"], [desc("full_date")])
    if state is None:
        return latest
    return top_row(state.select(*STATE_COLUMNS).unionByName(latest), ["account_number"], [desc("full_date")])


def customer_balances(state: DataFrame, *within: str) -> DataFrame:
    """Current balance, accounts and last date per customer and currency (and the columns ``within``) from the account state."""
    return state.groupBy("customer_id", "currency_code", *within).agg(
        F.sum("balance").alias("current_balance"),
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        F.max("full_date").alias("last_date"),
    )


def newest_balances(balances: DataFrame) -> DataFrame:
    """Each account's balance of its newest day."""
    return top_row(balances, ["account_number"], [desc("full_date")])


def combined_sums(sums: DataFrame) -> DataFrame:
    """The current balance per customer and currency from the sums of all buckets."""
    return sums.groupBy("customer_id", "currency_code").agg(
        F.sum("current_balance").cast("decimal(38,9)").alias("current_balance"), F.sum("accounts").cast("bigint").alias("accounts"), F.max("last_date").alias("last_date"))


def merge_days(tables: PartTables) -> None:
    """Bring the account state and the customers' sums up to date with every day stored so far."""
    tables.merge("accounts", newest_balances, {"customers": lambda state: customer_balances(state, "bucket")})


def start_balance_stream(spark: SparkSession, source_dir: str, tables: PartTables, checkpoint_dir: str, buckets: int = 8, days_per_batch: int = 1) -> StreamingQuery:
    """Stream the daily balance files under ``source_dir`` (oldest first) into the account state and the customers' sums."""
    stream = (
        spark.readStream.schema(SCHEMAS["account_balances"])
        .option("maxFilesPerTrigger", days_per_batch)
        .parquet(source_dir)
    )
    bucket = F.pmod(F.xxhash64("account_number"), F.lit(buckets)).cast("int")

    def store(batch: DataFrame, batch_id: int) -> None:
        if tables.add(batch_id, account_day_balances(batch).select(*STATE_COLUMNS, bucket.alias("bucket"))) >= MERGE_AFTER:
            merge_days(tables)

    return (
        stream.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def run_balance_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, buckets: int = 8) -> DataFrame:
    """Process every balance day not yet processed and return the current balances, whose tables are stored under ``table_dir``.

    Choose ``buckets`` so that one holds about a gigabyte of accounts, and keep the number for as long as the tables live.
    """
    tables = PartTables(spark, table_dir, "bucket")
    with data_batches_only(spark):
        query = start_balance_stream(spark, source_dir, tables, checkpoint_dir, buckets)
    query.awaitTermination()
    merge_days(tables)
    sums = tables.read("customers")
    return combined_sums(sums if sums is not None else current_balance_batch(spark.createDataFrame([], SCHEMAS["account_balances"])))


def current_balance_batch(balances: DataFrame) -> DataFrame:
    """The same result computed on a whole balance table at once."""
    return customer_balances(merge_account_state(None, account_day_balances(balances)))
