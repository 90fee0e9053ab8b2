"""Greedy leader clustering as a parallel computation.

Sequential greedy clustering walks keys in a total order; an unassigned key becomes a
leader and claims every later unassigned key similar to it. The leaders are exactly the
lexicographically-first maximal independent set of the similarity graph in that order
(Blelloch, Fineman and Shun, 2012), which rounds of joins compute: an undecided key with
no earlier undecided neighbour becomes a leader, and its undecided neighbours are
decided as followers. After the last round every follower joins its earliest adjacent
leader, which is the leader that claims it in the sequential walk. Claims are not
transitive, so this is not connected components.

Each round is a handful of joins over the shrinking graph; the state is checkpointed
every round so lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotlight.session import cut_lineage


def greedy_leaders(nodes: DataFrame, key_col: str, order: Column, edges: DataFrame) -> DataFrame:
    """Return ``(key, leader)`` for every node.

    ``order`` is a column of ``nodes`` (a struct or scalar) giving the walk order;
    ``edges`` holds undirected pairs ``(a, b)`` of similar keys. The first undecided key of
    the walk becomes a leader in every round, so the rounds come to an end.
    """
    n = cut_lineage(nodes.select(F.col(key_col).alias("key"), order.alias("ord")))
    e = cut_lineage(edges.select("a", "b").where(F.col("a") != F.col("b")))
    directed = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    live = cut_lineage(
        directed.join(n.select(F.col("key").alias("a"), F.col("ord").alias("oa")), "a")
        .join(n.select(F.col("key").alias("b"), F.col("ord").alias("ob")), "b")
    )
    undecided = n
    leader_parts = []
    while True:
        blocked = live.where(F.col("ob") < F.col("oa")).select(F.col("a").alias("key")).distinct()
        new_leaders = cut_lineage(undecided.join(blocked, "key", "left_anti").select("key"))
        leader_parts.append(new_leaders)
        claimed = live.join(new_leaders.select(F.col("key").alias("b")), "b").select(F.col("a").alias("key")).distinct()
        undecided = cut_lineage(
            undecided.join(new_leaders, "key", "left_anti").join(claimed, "key", "left_anti")
        )
        if undecided.limit(1).count() == 0:
            break
        keep = undecided.select("key")
        live = cut_lineage(
            live.join(keep.select(F.col("key").alias("a")), "a", "left_semi")
            .join(keep.select(F.col("key").alias("b")), "b", "left_semi")
        )
    leaders = leader_parts[0]
    for p in leader_parts[1:]:
        leaders = leaders.unionByName(p)
    leaders = cut_lineage(leaders)
    followers = n.join(leaders, "key", "left_anti")
    assigned = (
        directed.join(followers.select(F.col("key").alias("a"), F.col("ord").alias("oa")), "a")
        .join(leaders.select(F.col("key").alias("b")), "b")
        .join(n.select(F.col("key").alias("b"), F.col("ord").alias("ob")), "b")
        .where(F.col("ob") < F.col("oa"))
        .groupBy(F.col("a").alias("key"))
        .agg(F.min_by("b", "ob").alias("leader"))
    )
    return leaders.select("key", F.col("key").alias("leader")).unionByName(assigned)
