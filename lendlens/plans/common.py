"""Pieces several lending jobs share: current vintage rows, the person bridge, stage writes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import desc, top_row
from ..sources.store import StageStore

# The as-of day of the data: offers are also snapshotted on it.
AS_OF = dt.date(2026, 1, 5)
# First business date the reports look at.
REPORT_START = dt.date(2025, 1, 1)


def current_vintage(vintage: DataFrame, *columns: str) -> DataFrame:
    """The vintage panel as last loaded: per (deal_reference, business_date) the row with the greatest loaded_at.

    A loan-date may be loaded again with corrected values; exact repeats collapse.
    With ``columns``, only they and the keys are read and kept.
    """
    if columns:
        vintage = vintage.select(*dict.fromkeys(["deal_reference", "business_date", "loaded_at", *columns]))
    return top_row(vintage, ["deal_reference", "business_date"], [desc("loaded_at")])


def person_links(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, id_number) pairs: every system id of a person, any date."""
    return (
        customers.where(F.col("id_number").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", "id_number")
        .distinct()
    )


def newest_stated(profiles: DataFrame, value: Column, name: str) -> DataFrame:
    """Per customer the newest ``value`` that is not null, whatever later profile versions leave out."""
    stated = profiles.select("customer_id", "updated_at", value.alias(name)).where(F.col("customer_id").isNotNull() & F.col(name).isNotNull())
    return stated.groupBy("customer_id").agg(F.max_by(name, "updated_at").alias(name))


def write_stage(spark: SparkSession, name: str, df: DataFrame, partition_by: list[str] | None = None,
                check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Write a job's result as the current version of table ``name``, once ``check`` accepts it, and return the stored rows."""
    return StageStore(spark).replace(name, df, partition_by=partition_by, check=check)
