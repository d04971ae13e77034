"""Retweet cascades: waves of retweets spreading from a message's author.

Tables: ``messages(user_id, message_id)`` says who posted a message;
``retweets(user_id, subscriber_id, message_id)`` says that ``subscriber_id``
retweeted ``message_id`` from ``user_id``. The first wave are retweets taken
directly from the author; wave ``d + 1`` are retweets taken from a wave-``d``
retweeter of the same message.

Counts are of *paths*, not people: repeated rows multiply, cycles are followed.
Counting operators never list the paths. They aggregate edges to
``(user, message)`` multiplicities first and propagate counts over them, so a
viral message (one key holding a large share of all rows) is reduced by
map-side partial aggregation before any shuffle instead of landing in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tidemark.session import cut_lineage

COUNT_COLUMNS = ["user_id", "message_id", "total_number_retweets"]
RANKED_COLUMNS = ["user_id", "first_name", "last_name", "message_id", "text", "total_number_retweets"]


def authored(messages: DataFrame) -> DataFrame:
    """``(user_id, message_id, copies)``: each posted message with its row count.

    A message row repeated n times makes every cascade path of it count n times.
    """
    return (
        messages.where(F.col("user_id").isNotNull() & F.col("message_id").isNotNull())
        .groupBy("user_id", "message_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def edge_counts(retweets: DataFrame) -> DataFrame:
    """``(user_id, subscriber_id, message_id, edges)``: multiplicity of each retweet edge.

    A null subscriber is kept: such a row is a path of its own but cannot be
    extended.
    """
    return (
        retweets.where(F.col("user_id").isNotNull() & F.col("message_id").isNotNull())
        .groupBy("user_id", "subscriber_id", "message_id")
        .agg(F.count(F.lit(1)).alias("edges"))
    )


def fanout(retweets: DataFrame) -> DataFrame:
    """``(via_id, message_id, fanout)``: how many retweets each user gave out per message."""
    return (
        retweets.where(F.col("user_id").isNotNull() & F.col("message_id").isNotNull())
        .groupBy(F.col("user_id").alias("via_id"), "message_id")
        .agg(F.count(F.lit(1)).alias("fanout"))
    )


def first_wave(messages: DataFrame, retweets: DataFrame) -> DataFrame:
    """Retweets taken directly from the message's author.

    One row per pair of a messages row and a retweets row with equal user_id
    and message_id; repeats in either table multiply.
    """
    return messages.select("user_id", "message_id").join(
        retweets.select("user_id", "subscriber_id", "message_id"),
        ["user_id", "message_id"],
    ).select("user_id", "subscriber_id", "message_id")


def second_wave(first: DataFrame, retweets: DataFrame) -> DataFrame:
    """Retweets of a first-wave retweeter (``via_id``) for the same message.

    ``user_id`` stays the original author.
    """
    hop = retweets.select(
        F.col("user_id").alias("via_id"), "subscriber_id", "message_id"
    )
    return (
        first.select("user_id", F.col("subscriber_id").alias("via_id"), "message_id")
        .join(hop, ["via_id", "message_id"])
        .select("user_id", "via_id", "subscriber_id", "message_id")
    )


def two_wave_retweets(messages: DataFrame, retweets: DataFrame) -> DataFrame:
    """Bag union of both waves, each row credited to the author."""
    first = first_wave(messages, retweets)
    second = second_wave(first, retweets).drop("via_id")
    return first.unionByName(second)


def retweet_counts(messages: DataFrame, retweets: DataFrame) -> DataFrame:
    """First- plus second-wave paths per ``(author, message)``.

    For an author ``a`` of message ``m`` posted ``copies`` times::

        total = copies * sum over retweet rows (a, s, m) of (1 + fanout(s, m))

    where ``fanout(s, m)`` is the number of retweets ``s`` gave out for ``m``.
    One shuffle moves the retweet rows (keyed by subscriber and message, which
    spreads a viral message over many keys); the rest are partial aggregates.
    """
    edges = retweets.where(
        F.col("user_id").isNotNull() & F.col("message_id").isNotNull()
    ).select("user_id", F.col("subscriber_id").alias("via_id"), "message_id")
    per_edge = edges.join(fanout(retweets), ["via_id", "message_id"], "left")
    per_pair = per_edge.groupBy("user_id", "message_id").agg(
        F.count(F.lit(1)).alias("first"),
        F.coalesce(F.sum("fanout"), F.lit(0)).alias("second"),
    )
    return per_pair.join(authored(messages), ["user_id", "message_id"]).select(
        "user_id",
        "message_id",
        (F.col("copies") * (F.col("first") + F.col("second"))).alias("total_number_retweets"),
    )


def paths_over_edges(posts: DataFrame, edges: DataFrame) -> DataFrame:
    """``retweet_counts`` from ``authored`` messages and ``edge_counts`` instead of raw rows."""
    given = edges.groupBy(F.col("user_id").alias("via_id"), "message_id").agg(F.sum("edges").alias("fanout"))
    per_pair = (
        edges.withColumnRenamed("subscriber_id", "via_id")
        .join(given, ["via_id", "message_id"], "left")
        .groupBy("user_id", "message_id")
        .agg(F.sum(F.col("edges") * (1 + F.coalesce("fanout", F.lit(0)))).alias("paths"))
    )
    return per_pair.join(posts, ["user_id", "message_id"]).select(
        "user_id", "message_id", (F.col("copies") * F.col("paths")).alias("total_number_retweets")
    )


def wave_paths(messages: DataFrame, retweets: DataFrame, max_depth: int) -> DataFrame:
    """``(user_id, message_id, depth, paths)`` for depths 1..max_depth.

    Path counts are propagated level by level over the frontier
    ``(author, message, node) -> paths``: each level is one join with the edge
    multiplicities and one aggregation, so the frontier never holds more than
    one row per node reached in a message. Edges and each frontier are stored
    once, so every level is computed exactly once.
    """
    edges = cut_lineage(edge_counts(retweets), "wave-edges")
    step = edges.select(
        F.col("user_id").alias("node"),
        F.col("subscriber_id").alias("next_node"),
        "message_id",
        "edges",
    )
    # Stored first: a join with an aggregate on one side cannot be split at a viral message.
    frontier = edges.join(cut_lineage(authored(messages), "wave-posts"), ["user_id", "message_id"]).select(
        "user_id",
        "message_id",
        F.col("subscriber_id").alias("node"),
        (F.col("edges") * F.col("copies")).alias("paths"),
    )
    levels = []
    for depth in range(1, max_depth + 1):
        if depth > 1:
            frontier = (
                frontier.where(F.col("node").isNotNull())
                .join(step, ["node", "message_id"])
                .groupBy("user_id", "message_id", F.col("next_node").alias("node"))
                .agg(F.sum(F.col("paths") * F.col("edges")).alias("paths"))
            )
        if depth < max_depth:
            frontier = cut_lineage(frontier, "wave-frontier")
        levels.append(
            frontier.groupBy("user_id", "message_id")
            .agg(F.sum("paths").alias("paths"))
            .withColumn("depth", F.lit(depth))
        )
    return _union(levels).select("user_id", "message_id", F.col("depth").cast("int"), "paths")


def third_wave_paths(messages: DataFrame, retweets: DataFrame) -> DataFrame:
    """Number of third-wave paths per ``(author, message)``: what the two-wave count leaves out."""
    return (
        wave_paths(messages, retweets, 3)
        .where(F.col("depth") == 3)
        .select("user_id", "message_id", F.col("paths").alias("third_wave_paths"))
    )


def ranked_messages(
    counts: DataFrame, user_dir: DataFrame, message_dir: DataFrame
) -> DataFrame:
    """Counts with the author's names and the message text, most retweeted first.

    Both lookups are required; repeated directory ids repeat rows. Ties are
    ordered by author and message, which also keeps the range partitioning of
    the sort even when most messages share a small count.
    """
    return (
        counts.join(user_dir.select("user_id", "first_name", "last_name"), "user_id")
        .join(message_dir.select("message_id", "text"), "message_id")
        .select(
            "user_id",
            "first_name",
            "last_name",
            "message_id",
            "text",
            F.col("total_number_retweets").cast("int").alias("total_number_retweets"),
        )
        .orderBy(F.desc("total_number_retweets"), "user_id", "message_id")
    )


def top_messages(ranked: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` ranked rows with a total order on ties (top-k, no full sort)."""
    return ranked.orderBy(
        F.desc("total_number_retweets"),
        F.asc_nulls_first("user_id"),
        F.asc_nulls_first("message_id"),
        F.asc_nulls_first("first_name"),
        F.asc_nulls_first("last_name"),
        F.asc_nulls_first("text"),
    ).limit(k)


def top_users(counts: DataFrame, user_dir: DataFrame, k: int = 10) -> DataFrame:
    """Authors with the most two-wave paths over all their messages, with names."""
    per_author = counts.groupBy("user_id").agg(
        F.sum("total_number_retweets").alias("total_number_retweets")
    )
    return (
        per_author.join(user_dir.select("user_id", "first_name", "last_name"), "user_id")
        .orderBy(
            F.desc("total_number_retweets"),
            F.asc_nulls_first("user_id"),
            F.asc_nulls_first("first_name"),
            F.asc_nulls_first("last_name"),
        )
        .limit(k)
        .select("user_id", "first_name", "last_name", "total_number_retweets")
    )


def canonical_names(user_dir: DataFrame) -> DataFrame:
    """One trimmed name per user: the first by (first_name, last_name), nulls last."""
    first = F.trim("first_name")
    last = F.trim("last_name")
    best = F.min(
        F.struct(
            first.isNull().alias("no_first"),
            first.alias("first_name"),
            last.isNull().alias("no_last"),
            last.alias("last_name"),
        )
    )
    return (
        user_dir.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(best.alias("best"))
        .select(
            "user_id",
            F.col("best.first_name").alias("first_name"),
            F.col("best.last_name").alias("last_name"),
        )
    )


def named_ranked_users(
    counts: DataFrame, user_dir: DataFrame, message_dir: DataFrame
) -> DataFrame:
    """Ranked counts with one normalised name per author and one text per message.

    Authors without a directory row keep their counts with null names; a
    message needs a text row, whose first non-null text (ascending) is used.
    """
    texts = message_dir.groupBy("message_id").agg(F.min("text").alias("text"))
    return (
        counts.join(texts, "message_id")
        .join(canonical_names(user_dir), "user_id", "left")
        .select(
            "user_id", "first_name", "last_name", "message_id", "text", "total_number_retweets"
        )
        .orderBy(F.desc("total_number_retweets"), "user_id", "message_id")
    )


def author_message_counts(messages: DataFrame, counts: DataFrame) -> DataFrame:
    """Per author: messages posted, two-wave paths received, messages retweeted."""
    posted = (
        messages.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("message_id").alias("messages"))
    )
    received = counts.groupBy("user_id").agg(
        F.sum("total_number_retweets").alias("two_wave_total"),
        F.count(F.lit(1)).alias("retweeted_messages"),
    )
    return posted.join(received, "user_id", "left").select(
        "user_id",
        "messages",
        F.coalesce("two_wave_total", F.lit(0)).cast("bigint").alias("two_wave_total"),
        F.coalesce("retweeted_messages", F.lit(0)).cast("bigint").alias("retweeted_messages"),
    )


def distinct_two_wave_reach(
    messages: DataFrame, retweets: DataFrame, counts: DataFrame
) -> DataFrame:
    """Distinct non-null retweeters over both waves, next to the path count.

    Works on distinct edges, so repeated rows cost nothing, and the final
    distinct count is a two-level aggregation that splits a viral message's
    retweeters over many tasks.
    """
    distinct_edges = retweets.where(
        F.col("user_id").isNotNull() & F.col("message_id").isNotNull()
    ).select("user_id", "subscriber_id", "message_id").distinct()
    # Stored first, both: a join with an aggregate on one side cannot be split at a viral message.
    distinct_edges = cut_lineage(distinct_edges, "distinct-edges")
    posts = messages.where(
        F.col("user_id").isNotNull() & F.col("message_id").isNotNull()
    ).select("user_id", "message_id").distinct()
    posts = cut_lineage(posts, "distinct-posts")
    wave1 = distinct_edges.join(posts, ["user_id", "message_id"])
    hop = distinct_edges.where(F.col("subscriber_id").isNotNull()).select(
        F.col("user_id").alias("via_id"), F.col("subscriber_id").alias("reached"), "message_id"
    )
    wave2 = wave1.select(
        "user_id", F.col("subscriber_id").alias("via_id"), "message_id"
    ).join(hop, ["via_id", "message_id"]).select(
        "user_id", "message_id", F.col("reached").alias("subscriber_id")
    )
    people = (
        wave1.select("user_id", "message_id", "subscriber_id")
        .unionByName(wave2)
        .where(F.col("subscriber_id").isNotNull())
        .distinct()
        .groupBy("user_id", "message_id")
        .agg(F.count(F.lit(1)).alias("distinct_retweeters"))
    )
    return counts.join(people, ["user_id", "message_id"], "left").select(
        "user_id",
        "message_id",
        F.coalesce("distinct_retweeters", F.lit(0)).cast("bigint").alias("distinct_retweeters"),
        F.col("total_number_retweets").alias("paths"),
    )


def user_retweet_activity(retweets: DataFrame) -> DataFrame:
    """Per user: retweets made, times retweeted, distinct messages retweeted."""
    made = retweets.select(
        F.col("subscriber_id").alias("user_id"),
        F.lit(1).alias("made"),
        F.lit(0).alias("received"),
        "message_id",
    )
    received = retweets.select(
        "user_id",
        F.lit(0).alias("made"),
        F.lit(1).alias("received"),
        F.lit(None).cast("bigint").alias("message_id"),
    )
    return (
        made.unionByName(received)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("made").cast("bigint").alias("retweets_made"),
            F.sum("received").cast("bigint").alias("times_retweeted"),
            F.count_distinct("message_id").alias("messages_retweeted"),
        )
    )


def self_retweets(retweets: DataFrame) -> DataFrame:
    """Rows where a user retweeted themself, counted per ``(user, message)``."""
    return (
        retweets.where(F.col("user_id").isNotNull() & (F.col("user_id") == F.col("subscriber_id")))
        .groupBy("user_id", "message_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def messages_without_retweets(messages: DataFrame, retweets: DataFrame) -> DataFrame:
    """Posted messages nobody retweeted from their author, with off-cascade row counts."""
    posts = messages.where(
        F.col("user_id").isNotNull() & F.col("message_id").isNotNull()
    ).select("user_id", "message_id").distinct()
    # Distinct pairs: the map-side partial aggregate collapses a viral message
    # to one row per task before the shuffle of the anti-join's right side.
    direct = retweets.select("user_id", "message_id").distinct()
    other = (
        retweets.where(F.col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(F.count(F.lit(1)).alias("other_retweets"))
    )
    return (
        posts.join(direct, ["user_id", "message_id"], "left_anti")
        .join(other, "message_id", "left")
        .select(
            "user_id",
            "message_id",
            F.coalesce("other_retweets", F.lit(0)).cast("bigint").alias("other_retweets"),
        )
    )


def dangling_retweets(messages: DataFrame, retweets: DataFrame) -> DataFrame:
    """Retweet rows that belong to no known message, with the reason.

    An anti-join against the raw message ids: repeated ids cannot repeat rows,
    and with no aggregate on the right the join keeps the plain shape for
    which adaptive execution splits a viral message's partition.
    """
    known = messages.where(F.col("message_id").isNotNull()).select("message_id")
    return retweets.join(known, "message_id", "left_anti").select(
        "user_id",
        "subscriber_id",
        "message_id",
        F.when(F.col("message_id").isNull(), F.lit("null_message"))
        .otherwise(F.lit("unknown_message"))
        .alias("reason"),
    )


def cascade_levels(messages: DataFrame, retweets: DataFrame) -> DataFrame:
    """``(user_id, message_id, node, depth)``: every user reachable from an author, at its BFS depth.

    Breadth-first search over distinct edges, all messages at once: each round
    joins the newest frontier with the edges, drops users already visited and
    stops when no new user is found. Edges and every frontier are stored as
    tables, so each round's plan is a join of stored tables and the visited
    set is a union of stored frontiers. The author is at depth 0.
    """
    edges = cut_lineage(
        retweets.where(
            F.col("user_id").isNotNull()
            & F.col("subscriber_id").isNotNull()
            & F.col("message_id").isNotNull()
        )
        .select(F.col("user_id").alias("node"), F.col("subscriber_id").alias("next_node"), "message_id")
        .distinct()
    )
    roots = cut_lineage(
        messages.where(F.col("user_id").isNotNull() & F.col("message_id").isNotNull())
        .select("user_id", "message_id", F.col("user_id").alias("node"), F.lit(0).alias("depth"))
        .distinct()
    )
    levels = [roots]
    frontier = roots
    depth = 0
    while True:
        depth += 1
        reached = (
            frontier.join(edges, ["node", "message_id"])
            .select("user_id", "message_id", F.col("next_node").alias("node"))
            .distinct()
            .join(
                _union(levels).select("user_id", "message_id", "node"),
                ["user_id", "message_id", "node"],
                "left_anti",
            )
            .withColumn("depth", F.lit(depth))
        )
        frontier = cut_lineage(reached)
        if frontier.isEmpty():
            break
        levels.append(frontier)
    return _union(levels)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def cascade_reach(messages: DataFrame, retweets: DataFrame) -> DataFrame:
    """Distinct users reached from each author at any depth, and the deepest wave."""
    return (
        cascade_levels(messages, retweets)
        .where(F.col("node") != F.col("user_id"))
        .groupBy("user_id", "message_id")
        .agg(
            F.count(F.lit(1)).alias("reached"),
            F.max("depth").cast("int").alias("max_depth"),
        )
    )


def deep_ranked_messages(
    messages: DataFrame,
    retweets: DataFrame,
    user_dir: DataFrame,
    message_dir: DataFrame,
    max_wave: int | None = None,
) -> DataFrame:
    """Messages by the retweets of their whole cascade, with author names and text.

    Each retweet row counts once, however many paths lead to it; its wave is
    one more than its giver's depth. ``max_wave`` leaves out later waves.
    """
    givers = cascade_levels(messages, retweets)
    if max_wave is not None:
        givers = givers.where(F.col("depth") < max_wave)
    totals = (
        givers.join(fanout(retweets).withColumnRenamed("via_id", "node"), ["node", "message_id"])
        .groupBy("user_id", "message_id")
        .agg(F.sum("fanout").alias("total_number_retweets"))
    )
    return (
        totals.join(user_dir.select("user_id", "first_name", "last_name"), "user_id")
        .join(message_dir.select("message_id", "text"), "message_id")
        .select(*RANKED_COLUMNS)
        .orderBy(F.desc("total_number_retweets"), "user_id", "message_id")
    )


def cascade_depth_profile(messages: DataFrame, retweets: DataFrame) -> DataFrame:
    """Users first reached at each depth of each (author, message) cascade."""
    return (
        cascade_levels(messages, retweets)
        .where(F.col("depth") > 0)
        .groupBy("user_id", "message_id", F.col("depth").cast("int").alias("depth"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
