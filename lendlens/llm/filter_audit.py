"""How text filters interact: what each filter removes at each place of every possible order.

Documents are first counted by source and by the set of filters they fail, so the orders are tried on a few cells
instead of on documents.  Each cell folds over the array of all orders and gives one struct of counts per order and step; the
arrays of a source's cells are added element by element.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.shared import bound, stored, table

LEAST_WORDS = 50
LEAST_DISTINCT = 65
MOST_CAPITALS = 5
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_text_filters(text: Column) -> Column:
    """Letters of the filters that a text fails, in alphabetical order.

    A: under 50 words.  B: under 65% of the words are distinct.  C: over 5% of the characters are A to Z.  D: a character of ``#$%&*|``.  A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]", ""))

    def by_words(words: Column) -> Column:
        few, repetitive = F.size(words) < LEAST_WORDS, 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words)
        return F.concat(F.when(few, "A").otherwise(""), F.when(repetitive, "B").otherwise(""))

    return F.concat(
        bound(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), by_words),
        F.when(100 * capitals > MOST_CAPITALS * F.char_length(text), "C").otherwise(""), F.when(text.rlike(r"[#$%&*|]"), "D").otherwise(""))


def is_repeat(rows: DataFrame, key: str, content: str) -> DataFrame:
    """``rows`` with ``repeat``: whether a row with a smaller ``key`` has the same ``content``.  Rows without a key are no repeats."""
    firsts = rows.groupBy(F.col(content).alias("_content")).agg(F.min(key).alias("_first"))
    same = (F.col(key) == F.col("_first")) & F.col(content).eqNullSafe(F.col("_content"))
    return rows.join(firsts, same, "left").withColumn("repeat", F.col(key).isNotNull() & F.col("_first").isNull()).drop("_content", "_first")


def _steps(order: Column, failed: Column, documents: Column, good: Column, toxic: Column, filters: int) -> Column:
    """Counts of one cell at each step of an order."""

    def step(state: Column, at: Column) -> Column:
        letter = F.substring(order, at, F.lit(1))
        fails, gone = F.contains(failed, letter), state["gone"]
        removed = fails & ~gone
        number = lambda condition, value: F.when(condition, value).otherwise(F.lit(0)).cast("long")
        counts = (number(~fails & ~gone, documents), number(removed, documents), number(fails & gone, documents), number(failed == letter, documents), number(removed, good), number(removed, toxic))
        entry = F.struct(order.alias("filter_order"), at.alias("step"), letter.alias("letter"), *(c.alias(n) for c, n in zip(counts, COUNTS, strict=True)))
        return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(entry)).alias("steps"))

    layout = f"array<struct<filter_order:string,step:int,letter:string,{','.join(f'{c}:bigint' for c in COUNTS)}>>"
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(layout).alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(filters)), start, step, lambda state: state["steps"])


def _added(left: Column, right: Column) -> Column:
    """Two arrays of steps added element by element."""
    names = ("filter_order", "step", "letter")
    return F.zip_with(left, right, lambda a, b: F.struct(*(a[n].alias(n) for n in names), *((a[c] + b[c]).alias(c) for c in COUNTS)))


def filter_audit(documents: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What filters remove, per ``part``, order of the filters and step.

    ``documents`` has ``part``, ``failed`` (the letters of the filters that the document fails), ``good`` and ``toxic`` (booleans; null counts as false).  The counts of a step are documents
    ``kept`` after it, ``removed`` by it, ``redundant`` (failing its filter, but removed before), ``unique_fails`` (failing only its filter), and the good and
    toxic ones among the removed.  ``shapley`` is what its filter removes in all orders together.

    A null part stays a part of its own.  Other columns are ignored.  Without documents there are no rows.  The number of orders is the factorial of the number of filters.
    """
    orders = F.array(*(F.lit("".join(order)) for order in permutations(sorted(filters))))
    flagged = lambda name: F.count_if(F.coalesce(F.col(name), F.lit(False)))
    cells = documents.groupBy("part", "failed").agg(F.count("*").alias("documents"), flagged("good").alias("good"), flagged("toxic").alias("toxic"))
    folded = cells.select("part", F.flatten(F.transform(orders, lambda order: _steps(order, *map(F.col, ("failed", "documents", "good", "toxic")), len(filters)))).alias("steps"))
    merged = folded.groupBy("part").agg(F.collect_list("steps").alias("cells")).select(
        "part", F.aggregate(F.slice("cells", 2, F.size("cells")), F.get("cells", F.lit(0)), _added).alias("steps"))
    removed = lambda letter: F.aggregate("steps", F.lit(0).cast("long"), lambda total, s: total + F.when(s["letter"] == letter, s["removed"]).otherwise(F.lit(0)))
    totals = F.create_map(*(x for letter in filters for x in (F.lit(letter), removed(letter))))
    with_totals = bound(totals, lambda total: F.transform("steps", lambda s: F.struct(
        *(s[c].alias(c) for c in ("filter_order", "step", *COUNTS)), F.element_at(total, s["letter"]).alias("shapley"))))
    return merged.select("part", F.inline(with_totals))


def build_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of four text filters and of exact repeats (E) over all documents, by source."""
    text = F.coalesce("text", F.lit(""))
    documents = stored(table(spark, folder, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_text_filters(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest")), "filter-failures")
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = is_repeat(documents, "doc_id", "digest").withColumn("failed", F.concat("failed", F.when(F.col("repeat"), "E").otherwise("")))
    return filter_audit(marked.join(labels, "doc_id", "left"), "ABCDE")
