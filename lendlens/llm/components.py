"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.llm.shared import stored


def _state(links: DataFrame) -> tuple:
    """A number of links and a sum of their hashes, which stay the same when a round changes nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node.

    ``links`` has the columns ``a`` and ``b``; the result has ``node`` and
    ``component`` and holds every node that occurs in a link between two
    different nodes.  Each round first points all larger neighbours of a node
    at the smallest one, then does the same among the smaller ones.  The number of
    links never grows, no node's neighbours are gathered in a list, and the
    rounds grow with the logarithm of the longest chain.  Each round is stored.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(stars)
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        stars = stored(small.where("a <> b").distinct(), "links")
        seen = _state(stars)
        if seen == state:
            break
        state = seen
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
