"""Streaming daily call monitor.

Vendor call reports arrive one report day at a time.  Each report is cleaned
like the batch call log; a call whose day lies more than ``lateness_days``
before the greatest call day seen in earlier reports is dropped as late, and
an exact repeat of a kept row is dropped.  Both rules are Spark's own event-time
machinery: a watermark on the call day and ``dropDuplicatesWithinWatermark``.

The monitor (calls, distinct loans and contact flags per day, channel and outcome) is kept per call day, next to the counts per
loan that it is made of.  Reports change only the call days they mention, and a restart resumes after the last stored report.
The result equals the batch monitor whenever no row was late.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import clean_key
from ..plans.collections import call_day_expr, clean_call_rows
from ..sources.schemas import SCHEMAS
from .parts import MERGE_AFTER, PartTables

MONITOR_KEYS = ["call_day", "channel", "status_category"]
_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


@contextmanager
def stream_settings(spark: SparkSession, state_partitions: int | None = None):
    """Session settings a stream copies when it starts, restored right after the start.

    No-data batches (run only to advance the watermark) are skipped: late rows
    are still judged against the watermark of the earlier data batches, only
    state eviction waits for the next data batch.  ``state_partitions`` fixes
    the number of state partitions on a stream's first start (its checkpoint
    keeps it afterwards); streams get no adaptive coalescing, so it should
    match the arrival volume rather than a batch job's shuffle width.
    """
    settings = {_NO_DATA_BATCHES: "false"}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def data_batches_only(spark: SparkSession):
    """Start streams without the extra batches Spark runs only to advance the watermark."""
    return stream_settings(spark)


RAW_CALL_COLUMNS = [f.name for f in SCHEMAS["collection_calls"].fields]


def kept_calls(call_stream: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Cleaned calls of a report stream with late rows and exact repeats removed.

    The watermark trails the greatest call day seen by ``lateness_days`` plus
    one millisecond, so a call exactly ``lateness_days`` older than that day
    is still kept and only older ones are late.
    """
    raw = call_stream.select(*RAW_CALL_COLUMNS).withColumn("event_time", call_day_expr().cast("timestamp")).where(
        F.col("event_time").isNotNull() & clean_key("card_no").isNotNull()
    )
    deduped = raw.withWatermark("event_time", f"{lateness_days} days 1 millisecond").dropDuplicatesWithinWatermark()
    return clean_call_rows(deduped)


def call_counts(kept: DataFrame) -> DataFrame:
    """Each call as a count of one, with its contact flags as counts."""
    one_if = lambda flag: F.when(F.col(flag), 1).otherwise(0).cast("bigint")
    return kept.select(*MONITOR_KEYS, "deal_reference", F.lit(1).cast("bigint").alias("calls"), one_if("is_rpc").alias("rpc_calls"), one_if("is_ptp").alias("ptp_calls"))


def merged_counts(counts: DataFrame) -> DataFrame:
    """Counts of calls and reports added per call day, channel, outcome group and loan."""
    return counts.groupBy(*MONITOR_KEYS, "deal_reference").agg(*[F.sum(c).alias(c) for c in ("calls", "rpc_calls", "ptp_calls")])


def monitor_of(counts: DataFrame) -> DataFrame:
    """Per call day, channel and outcome group: calls, distinct loans, right-party and promise-to-pay calls."""
    return counts.groupBy(*MONITOR_KEYS).agg(
        F.sum("calls").cast("bigint").alias("calls"), F.count(F.lit(1)).cast("bigint").alias("loans"),
        F.sum("rpc_calls").cast("bigint").alias("rpc_calls"), F.sum("ptp_calls").cast("bigint").alias("ptp_calls"),
    )


def call_monitor(kept: DataFrame) -> DataFrame:
    """The monitor of a whole table of cleaned calls."""
    return monitor_of(merged_counts(call_counts(kept)))


def merge_reports(tables: PartTables) -> None:
    """Bring the monitor up to date with every report stored so far."""
    tables.merge("loan_counts", merged_counts, {"monitor": monitor_of})


def start_call_monitor_stream(
    spark: SparkSession, source_dir: str, tables: PartTables, checkpoint_dir: str, lateness_days: int = 30,
    reports_per_batch: int = 1,
) -> StreamingQuery:
    """Stream the report files under ``source_dir`` (oldest first, ``reports_per_batch`` per batch) into the monitor's tables."""
    stream = (
        spark.readStream.schema(SCHEMAS["collection_calls"])
        .option("maxFilesPerTrigger", reports_per_batch)
        .parquet(source_dir)
    )

    def store(kept: DataFrame, batch_id: int) -> None:
        if tables.add(batch_id, call_counts(kept)) >= MERGE_AFTER:
            merge_reports(tables)

    return (
        kept_calls(stream, lateness_days).writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def run_call_monitor(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                     lateness_days: int = 30, state_partitions: int | None = None) -> DataFrame:
    """Process every report not yet processed and return the monitor, which is stored under ``table_dir``."""
    tables = PartTables(spark, table_dir, "call_day")
    with stream_settings(spark, state_partitions):
        query = start_call_monitor_stream(spark, source_dir, tables, checkpoint_dir, lateness_days)
    query.awaitTermination()
    merge_reports(tables)
    monitor = tables.read("monitor")
    columns = [*MONITOR_KEYS, "calls", "loans", "rpc_calls", "ptp_calls"]
    return monitor.select(*columns) if monitor is not None else spark.createDataFrame([], "call_day date, channel string, status_category string, calls bigint, loans bigint, rpc_calls bigint, ptp_calls bigint")
