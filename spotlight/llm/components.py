"""Connected components of a graph whose edges don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotlight.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node in ``edges`` (a, b).

    Alternates two steps until the edges stay as they are: neighbours above a node move to
    its smallest neighbour, then those below it. Every component ends as a star around its
    smallest node. Smallest neighbours are found by partial aggregation, so a node with very
    many neighbours is no bottleneck.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    stars = saved(edges.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "edges")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        below = above.where("a > b").distinct()
        tops = _smallest(below)
        moved = below.join(tops, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = saved(moved.unionByName(tops.select("a", F.col("least").alias("b"))).distinct(), "edges")
        now = tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
