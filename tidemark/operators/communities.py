"""Dividing a graph into communities by modularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.graph import connected_components, graph_nodes, joined_pairs
from tidemark.session import cut_lineage


def _moved(edges: DataFrame, nodes: DataFrame, total: float, turn: int) -> DataFrame:
    """Nodes after those whose turn it is joined the neighbouring community that suits them best.

    ``edges``: (a, b, weight) in both directions; ``nodes``: (a, degree, community, moved). A community is
    worth the weight of a node's edges into it, less what chance would give. Only half of the
    nodes move at a time, so that two neighbours do not swap places for ever.
    """
    sizes = nodes.groupBy("community").agg(F.sum("degree").alias("size"))
    others = nodes.select(F.col("a").alias("b"), F.col("community").alias("choice"))
    joined = (
        edges.where("a != b").join(others, "b").groupBy("a", "choice").agg(F.sum("weight").alias("weight"))
        # Every node may also stay, even if no edge leads into its community.
        .unionByName(nodes.select("a", F.col("community").alias("choice"), F.lit(0.0).alias("weight")))
        .groupBy("a", "choice").agg(F.sum("weight").alias("weight"))
    )
    own = F.col("choice") == F.col("community")
    rest = F.col("size") - F.when(own, F.col("degree")).otherwise(0.0)
    valued = joined.join(nodes.select("a", "degree", "community"), "a").join(sizes.withColumnRenamed("community", "choice"), "choice").withColumn(
        "worth", F.round(F.col("weight") - F.col("degree") * rest / total, 9))
    best = valued.groupBy("a").agg(F.max(F.struct("worth", own.alias("own"), (-F.col("choice")).alias("choice")))["choice"].alias("choice"))
    free = F.pmod(F.xxhash64("a", F.lit(turn)), F.lit(2)) == 0
    return nodes.join(best, "a").select(
        "a", "degree", F.when(free, -F.col("choice")).otherwise(F.col("community")).alias("community"),
        (free & (-F.col("choice") != F.col("community"))).alias("moved"))


def _united(edges: DataFrame, found: DataFrame, total: float, rounds: int, settled: float) -> DataFrame:
    """``found`` (id, community) after nodes, and then communities as a whole, moved while it helps."""
    start, place = found.select(F.col("id").alias("a"), "community"), "id"
    while True:
        degrees = edges.groupBy("a").agg(F.sum("weight").alias("degree"))
        nodes = cut_lineage(degrees.join(start, "a").withColumn("moved", F.lit(True)), "nodes")
        count = nodes.count()
        for turn in range(rounds):
            nodes = cut_lineage(_moved(edges, nodes, total, turn), "nodes")
            # The first two turns give every node a chance to move.
            if turn and nodes.where("moved").count() <= settled * count:
                break
        names = nodes.select("a", F.col("community").alias("to"))
        found = cut_lineage(found.join(names, F.col(place) == F.col("a")).select("id", F.col("to").alias("community")), "communities")
        if nodes.select("community").distinct().count() == count:
            return found
        ends = names.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = cut_lineage(
            edges.join(names, "a").join(ends, "b").groupBy(F.col("to").alias("a"), F.col("to_b").alias("b")).agg(F.sum("weight").alias("weight")), "edges")
        start, place = edges.select("a").distinct().select("a", F.col("a").alias("community")), "community"


def graph_communities(adjacency: DataFrame, rounds: int = 12, settled: float = 0.01, passes: int = 2) -> DataFrame:
    """The community of every node, named after its smallest node id.

    Starting alone, nodes move to the neighbouring community that raises modularity most, until
    fewer than the share ``settled`` move or for ``rounds`` rounds. Each community then becomes
    one node of a smaller graph, and its members move together, until no two communities merge.
    A second pass lets single nodes leave the communities found so, which mends early mistakes.
    Parts of a community that no path inside it joins are communities of their own in the end.
    Edges and totals are summed by community before they are joined, so a hub is never gathered.
    """
    pairs = cut_lineage(joined_pairs(adjacency), "edges")
    edges = cut_lineage(
        pairs.select("a", "b", F.lit(1.0).alias("weight")).unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), F.lit(1.0).alias("weight"))),
        "edges")
    total = float(2 * pairs.count())
    found = cut_lineage(edges.select(F.col("a").alias("id")).distinct().withColumn("community", F.col("id")), "communities")
    for _ in range(passes if total else 0):
        found = _united(edges, found, total, rounds, settled)
    first = found.select(F.col("id").alias("a"), F.col("community").alias("of_a"))
    second = found.select(F.col("id").alias("b"), F.col("community").alias("of_b"))
    inside = pairs.join(first, "a").join(second, "b").where("of_a = of_b").select(F.col("a").alias("id"), F.col("b").alias("neighbour"))
    return connected_components(inside, graph_nodes(adjacency)).select("id", F.col("component").alias("community"))
