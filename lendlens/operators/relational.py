"""Relational building blocks shared by the lending jobs.

Deduplication here is skew-safe: "one row per key" is an aggregate over an
ordering struct, so Spark combines rows map-side before the shuffle and a key
that holds a third of the table still leaves each task one row per key.
Window functions are used only where every partition is bounded (one loan,
one account) or after aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.store import materialize


@dataclass(frozen=True)
class By:
    """One ordering term: column, direction and where nulls sort."""

    column: str
    desc: bool = False
    nulls_last: bool | None = None  # default: nulls last for desc, first for asc (Spark's default)


def asc(c: str, nulls_last: bool = False) -> By:
    return By(c, False, nulls_last)


def desc(c: str, nulls_last: bool = True) -> By:
    return By(c, True, nulls_last)


def _ascending_terms(df: DataFrame, term: By) -> list[Column]:
    """Columns whose ascending struct order equals ``term``'s order."""
    c = F.col(term.column)
    dtype = df.schema[term.column].dataType
    nulls_last = term.nulls_last if term.nulls_last is not None else term.desc
    null_rank = F.when(c.isNull(), F.lit(1 if nulls_last else 0)).otherwise(F.lit(0 if nulls_last else 1))
    if not term.desc:
        value = c
    elif isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        value = -F.unix_micros(c.cast("timestamp"))
    elif isinstance(dtype, T.DateType):
        value = -F.unix_date(c)
    elif isinstance(dtype, T.NumericType):
        value = -c
    elif isinstance(dtype, T.BooleanType):
        value = -c.cast("int")
    else:
        raise TypeError(f"descending order on {dtype} is not supported by aggregate ranking")
    return [null_rank, value]


def _aggregate_orderable(df: DataFrame, term: By) -> bool:
    dtype = df.schema[term.column].dataType
    return not term.desc or isinstance(
        dtype, T.TimestampType | T.TimestampNTZType | T.DateType | T.NumericType | T.BooleanType
    )


def ordering_struct(df: DataFrame, order: Sequence[By]) -> Column:
    terms = [t for o in order for t in _ascending_terms(df, o)]
    return F.struct(*[t.alias(f"_o{i}") for i, t in enumerate(terms)])


def _window_order(order: Sequence[By]) -> list[Column]:
    out = []
    for o in order:
        c = F.col(o.column)
        nulls_last = o.nulls_last if o.nulls_last is not None else o.desc
        if o.desc:
            out.append(c.desc_nulls_last() if nulls_last else c.desc_nulls_first())
        else:
            out.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    return out


def top_row(df: DataFrame, keys: Sequence[str], order: Sequence[By]) -> DataFrame:
    """Exactly one row per key: the first by ``order`` (QUALIFY ROW_NUMBER() = 1).

    Planned as an aggregate over (ordering, row) structs, so it combines
    map-side and tolerates hot keys.  Rows equal in every ordering column are
    broken by the remaining columns, which makes the result deterministic.
    A descending order on text cannot be folded into that struct; such keys
    fall back to a row-number window (meant for per-entity partitions).
    """
    payload = [c for c in df.columns]
    if not all(_aggregate_orderable(df, o) for o in order):
        rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*_window_order(order), *[F.col(c) for c in payload]))
        return df.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")
    packed = F.struct(
        ordering_struct(df, order).alias("o"),
        F.struct(*[F.col(c) for c in payload if c not in keys]).alias("r"),
    )
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_top"))
    rest = [F.col(f"_top.r.{c}").alias(c) for c in payload if c not in keys]
    return picked.select(*[F.col(k) for k in keys], *rest).select(*payload)


def top_ties(df: DataFrame, keys: Sequence[str], order: Sequence[By]) -> DataFrame:
    """Every row ranked first per key (QUALIFY DENSE_RANK() = 1): ties all stay."""
    with_key = df.withColumn("_ord", ordering_struct(df, order))
    best = with_key.groupBy(*keys).agg(F.min("_ord").alias("_best"))
    cond = [with_key[k].eqNullSafe(best[k]) for k in keys] + [with_key["_ord"] == best["_best"]]
    return with_key.join(best, cond, "left_semi").drop("_ord")


def row_number_within(df: DataFrame, keys: Sequence[str], order: Sequence[By], name: str = "rn") -> DataFrame:
    """Number each key's rows; for bounded partitions (one entity's history)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*_window_order(order))))


def share_of_total(df: DataFrame, measure: str, within: Sequence[str], name: str, scale: float = 100.0) -> DataFrame:
    """``scale`` x measure / total of the measure within ``within`` (an aggregated frame)."""
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(F.col(measure)).over(w)
    return df.withColumn(name, F.lit(scale) * F.try_divide(F.col(measure).cast("double"), total.cast("double")))


def share_by_join(df: DataFrame, measure: str, within: Sequence[str], name: str, scale: float = 100.0) -> DataFrame:
    """Like ``share_of_total`` but joins group totals back, so no window spans all rows."""
    totals = df.groupBy(*within).agg(F.sum(measure).alias("_total")) if within else df.agg(
        F.sum(measure).alias("_total")
    )
    joined = df.join(totals, list(within), "left") if within else df.crossJoin(F.broadcast(totals))
    return joined.withColumn(
        name, F.lit(scale) * F.try_divide(F.col(measure).cast("double"), F.col("_total").cast("double"))
    ).drop("_total")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name; columns missing from a frame become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def unpivot_long(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], variable: str, value: str, drop_nulls: bool = True
) -> DataFrame:
    """Columns to (variable, value) rows; nulls dropped like SQL UNPIVOT."""
    out = df.unpivot(list(ids), list(columns), variable, value)
    return out.where(F.col(value).isNotNull()) if drop_nulls else out


def first_non_null_by(priority: Column, value: Column) -> Column:
    """Aggregate: the value with the lowest priority among rows where it is not null."""
    return F.min(F.when(value.isNotNull(), F.struct(priority.alias("p"), value.alias("v"))))["v"]


def null_safe_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def global_row_number(df: DataFrame, order: Sequence[By], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based position of each row in a total order, without a single-partition window.

    Rows are range-partitioned on the order (a distributed sort), numbered
    within their range, and shifted by the row count of all earlier ranges.
    The ranges are stored first: Spark samples their borders anew on every
    pass, and numbers and offsets must come from the same ones.
    ``order`` must be total (end with a unique key) for the numbers to repeat.
    """
    cols = _window_order(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *cols).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*cols)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("_off")
    )
    return local.join(F.broadcast(offsets), ["_pid"], "inner").withColumn(
        name, (F.col("_off") + F.col("_local")).cast("bigint")
    ).drop("_pid", "_local", "_off")
