"""Connected components of an id graph, as Spark joins and aggregations.

Links come from groups of ids that share a key. Each group becomes a star on
its smallest id (one edge per member), never all pairs, so a hot key costs as
many edges as it has members.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is two aggregations and two joins over the edge list, the number of
rounds grows with the logarithm of the component size, and at the end every
component is a star on its smallest id. The edge list is checkpointed between
rounds to keep plans short and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailymart.session import cut_lineage

MAX_ROUNDS = 60


def star_edges(members: DataFrame, group: list[str], node: str = "id") -> DataFrame:
    """Edges (a, b), a > b, linking each member of a group to its smallest member."""
    roots = members.groupBy(*group).agg(F.min(node).alias("_root"))
    return (
        members.join(roots, group)
        .where(F.col(node) != F.col("_root"))
        .select(F.col(node).alias("a"), F.col("_root").alias("b"))
    )


def _canonical(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _canonical(both.join(lowest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    smaller = _both_ways(edges).where(F.col("v") < F.col("u"))
    lowest = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = smaller.join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(linked.unionByName(lowest.select(F.col("u").alias("a"), F.col("m").alias("b"))))


def components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """``node``, ``group_id`` (smallest node of its component) and ``group_size``."""
    current = cut_lineage(_canonical(edges))
    for _ in range(MAX_ROUNDS):
        nxt = cut_lineage(_small_star(_large_star(current)))
        unchanged = nxt.count() == current.count() and nxt.join(current, ["a", "b"], "left_anti").limit(1).count() == 0
        current = nxt
        if unchanged:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = current.select(F.col("a").alias(node), F.col("b").alias("group_id"))
    labelled = nodes.select(node).distinct().join(labels, node, "left").select(
        node, F.coalesce("group_id", F.col(node)).alias("group_id")
    )
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "group_id").select(node, "group_id", "group_size")
