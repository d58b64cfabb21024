"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b`` (longs): the smallest node it can reach.

    Large and small stars take turns: each node hangs its neighbours onto the smallest of them, until
    every component is one star.  The number of steps grows with the logarithm of the longest path, and
    a node with many neighbours is only ever aggregated, never gathered.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = _state(links)
    while before[0]:
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        links = small.select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
