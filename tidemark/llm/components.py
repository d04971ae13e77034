"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import sized_broadcast
from tidemark.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); the component is its smallest node.

    Each round hangs every node below its smallest neighbour and then links only what is left,
    so links shrink quickly and the rounds are about the logarithm of the longest path.
    """
    links = cut_lineage(links.select("a", "b").where("a != b").distinct(), "links")
    both = links.union(links.select("b", "a"))
    found = cut_lineage(both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node")), "components")
    while links.limit(1).count():
        both = links.union(links.select("b", "a"))
        parents = cut_lineage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")), "parents")
        grand = parents.select(F.col("a").alias("parent"), F.col("parent").alias("_top"))
        parents = sized_broadcast(cut_lineage(parents.join(sized_broadcast(grand), "parent", "left").select("a", F.coalesce("_top", "parent").alias("up")), "parents"))
        found = cut_lineage(
            found.join(parents, F.col("component") == F.col("a"), "left").select("node", F.coalesce("up", "component").alias("component")), "components")
        ends = parents.select(F.col("a").alias("b"), F.col("up").alias("other"))
        links = cut_lineage(
            links.join(parents, "a").join(ends, "b").select(F.col("up").alias("a"), F.col("other").alias("b")).where("a != b").distinct(), "links")
    return found
