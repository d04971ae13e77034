"""Degree analysis of a graph given as adjacency text.

Each line of ``adjacency(value)`` is a node id followed by neighbour ids,
separated by single spaces; a node may span several lines. A line is usable
when its first token is a non-empty string of digits. Degrees count neighbour
*tokens* (repeats, and the empty tokens of doubled or trailing spaces, count);
edge lists keep only tokens made of digits.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions.text import DIGITS, split_keep_empty
from tidemark.session import cut_lineage, deal


def usable_lines(adjacency: DataFrame) -> DataFrame:
    """``(id, tokens)`` for every usable line; tokens keep empty strings."""
    tokens = split_keep_empty(F.col("value"), " ")
    head = F.get(F.col("tokens"), 0)
    return (
        adjacency.select(tokens.alias("tokens"))
        .where(head.rlike(DIGITS))
        .select(head.try_cast("bigint").alias("id"), "tokens")
        .where(F.col("id").isNotNull())
    )


def node_degrees(adjacency: DataFrame, skip_empty_tokens: bool = False) -> DataFrame:
    """Connections per node id: tokens after the first, summed over its lines.

    By default every token counts, so a doubled or trailing space adds one;
    with ``skip_empty_tokens`` only non-empty tokens count.
    """
    tokens = F.col("tokens")
    if skip_empty_tokens:
        tokens = F.filter(tokens, lambda t: t != "")
    return (
        usable_lines(adjacency)
        .groupBy("id")
        .agg(F.sum(F.size(tokens) - 1).cast("bigint").alias("connections"))
    )


def neighbour_tokens(adjacency: DataFrame) -> DataFrame:
    """``(id, neighbour)``: one row per digit-only neighbour token, repeats kept."""
    later = F.slice(F.col("tokens"), 2, F.greatest(F.size("tokens") - 1, F.lit(1)))
    digits = F.filter(later, lambda t: t.rlike(DIGITS))
    return (
        usable_lines(adjacency)
        .select("id", F.explode(digits).alias("_n"))
        .select("id", F.col("_n").try_cast("bigint").alias("neighbour"))
        .where(F.col("neighbour").isNotNull())
    )


def adjacency_edges(adjacency: DataFrame) -> DataFrame:
    """Typed edge list ``(id, neighbour, occurrences)``; self edges kept."""
    return (
        neighbour_tokens(adjacency)
        .groupBy("id", "neighbour")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def distinct_neighbour_degrees(adjacency: DataFrame) -> DataFrame:
    """Distinct other nodes named per id; 0 for ids whose lines name none."""
    ids = usable_lines(adjacency).select("id").distinct()
    named = (
        neighbour_tokens(adjacency)
        .where(F.col("neighbour") != F.col("id"))
        .distinct()
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("neighbours"))
    )
    return ids.join(named, "id", "left").select(
        "id", F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours")
    )


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """How many nodes have each connection count."""
    return degrees.groupBy("connections").agg(F.count(F.lit(1)).alias("nodes"))


def least_connected(degrees: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lowest degrees (ties by id), then joined to names.

    The limit comes first, so an unnamed node uses up a place. The chosen side
    has at most ``k`` rows, which makes broadcasting it safe at any scale.
    """
    chosen = degrees.orderBy("connections", "id").limit(k)
    return (
        names.select("id", "name")
        .join(F.broadcast(chosen), "id")
        .select("id", "name", "connections")
        .orderBy("connections", "id", "name")
    )


def most_connected(degrees: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest degrees (ties by id), with names where known."""
    chosen = cut_lineage(degrees.orderBy(F.desc("connections"), "id").limit(k), "most-connected")
    # The names of the k chosen ids are picked first, so the name table is not shuffled.
    known = names.select("id", "name").join(F.broadcast(chosen.select("id")), "id", "left_semi")
    return (
        chosen.join(known, "id", "left")
        .select("id", "name", "connections")
        .orderBy(F.desc("connections"), "id", "name")
    )


def min_degree_nodes(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """Every named node at the smallest degree.

    The minimum is a one-row aggregate, joined on its value, so the plan holds
    an equi-join against a single broadcast row rather than a cross product.
    """
    smallest = degrees.agg(F.min("connections").alias("connections"))
    return (
        degrees.join(F.broadcast(smallest), "connections")
        .join(names.select("id", "name"), "id")
        .select("id", "name", "connections")
    )


def unnamed_nodes(adjacency: DataFrame, names: DataFrame) -> DataFrame:
    """Nodes owning a line or named as a neighbour that have no name row."""
    owned = usable_lines(adjacency).groupBy("id").agg(F.count(F.lit(1)).alias("lines"))
    mentioned = (
        neighbour_tokens(adjacency)
        .groupBy(F.col("neighbour").alias("id"))
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    return (
        owned.join(mentioned, "id", "full")
        .join(names.select("id"), "id", "left_anti")
        .select(
            "id",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
        )
    )


def asymmetric_edges(edges: DataFrame) -> DataFrame:
    """Edges ``id -> neighbour`` whose reverse is not listed (self edges excluded)."""
    pairs = edges.where(F.col("id") != F.col("neighbour")).select("id", "neighbour")
    reverse = pairs.select(F.col("neighbour").alias("id"), F.col("id").alias("neighbour"))
    return pairs.join(reverse, ["id", "neighbour"], "left_anti")


def approx_degree_quantiles(
    degrees: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the connection counts, one row per quantile."""
    qs = list(quantiles)
    values = degrees.agg(F.percentile_approx("connections", qs, accuracy).alias("v"))
    return values.select(
        F.posexplode("v").alias("_i", "connections")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("connections").cast("bigint").alias("connections"),
    )


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Edges are undirected. Each round moves every node to the smallest label
    among itself and its neighbours, then jumps each label to its own label
    (pointer doubling), which shortens long chains quickly. It stops when a
    round changes nothing. Labels are checkpointed every round.
    """
    keep = cut_lineage
    undirected = (
        edges.select(F.col("id").alias("src"), F.col("neighbour").alias("dst"))
        .unionByName(edges.select(F.col("neighbour").alias("src"), F.col("id").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    undirected = keep(undirected)
    labels = keep(nodes.select("id").distinct().withColumn("component", F.col("id")))
    while True:
        offered = (
            undirected.join(labels.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("component").alias("offer"))
        )
        hooked = labels.join(offered, "id", "left").select(
            "id", F.least("component", F.coalesce("offer", "component")).alias("component")
        )
        # Stored, so that the join on labels can be split once most nodes share one.
        hooked = keep(hooked)
        jumped = hooked.join(
            hooked.select(F.col("id").alias("component"), F.col("component").alias("grand")),
            "component",
            "left",
        ).select("id", F.least("component", F.coalesce("grand", "component")).alias("component"))
        updated = keep(jumped)
        changed = (
            updated.join(labels.withColumnRenamed("component", "before"), "id")
            .where(F.col("component") != F.col("before"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    return labels


def graph_nodes(adjacency: DataFrame) -> DataFrame:
    """Distinct ids that own a usable line or are named as a neighbour."""
    named = neighbour_tokens(adjacency).select(F.col("neighbour").alias("id"))
    return usable_lines(adjacency).select("id").unionByName(named).distinct()


def joined_pairs(adjacency: DataFrame) -> DataFrame:
    """Undirected edges ``(a, b)``, ``a < b``: once each, whichever side lists them; no self edges."""
    return (
        neighbour_tokens(adjacency)
        .where(F.col("id") != F.col("neighbour"))
        .select(F.least("id", "neighbour").alias("a"), F.greatest("id", "neighbour").alias("b"))
        .distinct()
    )


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(
        pairs.select(F.col("b").alias("id"), F.col("a").alias("other"))
    )


def node_clustering(adjacency: DataFrame) -> DataFrame:
    """Neighbours, triangles and clustering coefficient of every node.

    The coefficient is the share of a node's pairs of neighbours that are joined themselves;
    null with fewer than two neighbours. Every edge is directed from the node with fewer to the
    one with more neighbours, so that even a hub has few outgoing edges (at most the square root
    of twice the number of edges), and a triangle is found once, from the pair of edges that
    leave its first node. No node's neighbours are paired with each other as a whole.
    """
    pairs = cut_lineage(joined_pairs(adjacency), "edges")
    degrees = cut_lineage(_both_ways(pairs).groupBy("id").agg(F.count(F.lit(1)).alias("neighbours")), "degrees")
    low = degrees.select(F.col("id").alias("a"), F.struct("neighbours", "id").alias("rank_a"))
    high = degrees.select(F.col("id").alias("b"), F.struct("neighbours", "id").alias("rank_b"))
    ranked = pairs.join(low, "a").join(high, "b").select(F.array_sort(F.array("rank_a", "rank_b")).alias("ends"))
    directed = cut_lineage(ranked.select(F.col("ends")[0]["id"].alias("first"), F.col("ends")[1].alias("to")), "edges")
    wedges = directed.join(directed.withColumnRenamed("to", "next"), "first").where(F.col("to") < F.col("next"))
    closed = wedges.select("first", F.col("to.id").alias("second"), F.col("next.id").alias("third")).join(
        directed.select(F.col("first").alias("second"), F.col("to.id").alias("third")), ["second", "third"]
    )
    triangles = closed.select(F.explode(F.array("first", "second", "third")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    counted = graph_nodes(adjacency).join(degrees, "id", "left").join(triangles, "id", "left").select(
        "id", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("neighbours", "triangles")]
    )
    possible = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return counted.withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / possible))


def node_cores(adjacency: DataFrame) -> DataFrame:
    """How deep each node lies: the greatest k for which it is in a group joined k-fold inside.

    Each node starts with its number of neighbours and then, round after round, falls to the
    greatest k for which k of its neighbours still have k or more; where nothing falls any more,
    that is its core. A node's neighbours are counted by value, and values above its own count
    as its own, so a hub brings no more rows together than its core number. Every node knows how
    many neighbours support it, that is, have its value or more. Nodes that fell tell their
    neighbours, and only a node with too little support left looks at its neighbours again. In
    the first rounds most nodes fall; until half of them or fewer do, all look again instead,
    which costs less than telling nearly every neighbour first.
    """
    pairs = deal(_both_ways(joined_pairs(adjacency)), "id").persist(StorageLevel.DISK_ONLY)
    nodes = cut_lineage(pairs.groupBy("id").agg(F.count(F.lit(1)).alias("core")).withColumn("support", F.lit(0).cast("bigint")), "cores")
    by_value = Window.partitionBy("id").orderBy(F.desc("value"))
    number, most_fall = nodes.count(), True
    while not nodes.where("support < core").isEmpty():
        values = (
            pairs.join(nodes.where("support < core").select("id", "core"), "id")
            .join(nodes.select(F.col("id").alias("other"), F.col("core").alias("theirs")), "other")
            .groupBy("id", F.least("core", "theirs").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        held = (
            values.withColumn("n", F.sum("n").over(by_value))
            .withColumn("now", F.max(F.least("value", "n")).over(Window.partitionBy("id")))
            .groupBy("id", "now").agg(F.max(F.when(F.col("value") >= F.col("now"), F.col("n"))).alias("supporting"))
        )
        nodes = cut_lineage(
            nodes.join(held, "id", "left").select(
                "id", F.col("core").alias("before"), F.coalesce("now", "core").alias("core"), F.coalesce("supporting", "support").alias("support")),
            "cores",
        )
        most_fall = most_fall and 2 * nodes.where("core < before").count() > number
        if most_fall:
            nodes = nodes.select("id", "core", F.lit(0).cast("bigint").alias("support"))
            continue
        told = (
            pairs.join(nodes.where("core < before").select("id", "before", F.col("core").alias("after")), "id")
            .groupBy(F.col("other").alias("id"), "before", "after").agg(F.count(F.lit(1)).alias("n"))
        )
        lost = (
            told.join(nodes.select("id", "core"), "id").where("before >= core AND after < core")
            .groupBy("id").agg(F.sum("n").alias("lost"))
        )
        nodes = cut_lineage(
            nodes.join(lost, "id", "left").select("id", "core", (F.col("support") - F.coalesce("lost", F.lit(0))).alias("support")), "cores")
    pairs.unpersist()
    return graph_nodes(adjacency).join(nodes, "id", "left").select("id", F.coalesce("core", F.lit(0)).cast("int").alias("core"))
