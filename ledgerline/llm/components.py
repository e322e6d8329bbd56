"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from every id that has a link (columns a, b).

    Every round turns each id's neighbourhood into a star around its smallest
    member, first over the larger neighbours and then over the smaller ones,
    until nothing changes; the number of rounds grows with the logarithm of
    the longest chain. The links never leave the executors: merge joins keep
    Spark from broadcasting tables that are small only while compressed.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
                    .union(edges.select("b", "b").distinct()))
        seen = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.join(least.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .filter("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
                 .union(least.select("a", "low")).distinct())
        edges = stored(small, "links")
