"""Who spreads whose messages: the network of retweets over all messages.

A link leads from each user who retweeted (``subscriber_id``) to the user retweeted
(``user_id``), once for each pair. Self-retweets and rows with a null id make no link.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage, deal

#: Most users that a join may broadcast: a few megabytes.
FEW_USERS = 100_000


def retweet_links(retweets: DataFrame) -> DataFrame:
    """Distinct ``(source, target)`` pairs: source retweeted target."""
    return (
        retweets.where(F.col("subscriber_id") != F.col("user_id"))
        .select(F.col("subscriber_id").alias("source"), F.col("user_id").alias("target"))
        .distinct()
    )


def retweet_users(retweets: DataFrame) -> DataFrame:
    """Every distinct user who retweeted or was retweeted."""
    return (
        retweets.select(F.explode(F.array("user_id", "subscriber_id")).alias("user_id"))
        .where(F.col("user_id").isNotNull())
        .distinct()
    )


def user_influence(retweets: DataFrame, damping: float = 0.85, precision: float = 5e-5) -> DataFrame:
    """Influence of every user; being retweeted by influential users counts for more.

    The influences sum to 1. A user passes ``damping`` of theirs on in equal shares along
    their links; what is not passed on, all of it for users without links, is shared out
    among everyone. Rounds of this go on until one changes nobody's value by more than the
    share ``precision``; the values are then within about six times that of the exact ones.

    The links stay dealt by the user who passes influence on, so a round moves only what is
    passed, and that is summed by receiver before the shuffle.
    """
    share = F.lit(damping) / F.count(F.lit(1)).over(Window.partitionBy("source"))
    links = retweet_links(deal(retweets, "subscriber_id")).withColumn("share", share).persist(StorageLevel.DISK_ONLY)
    # A user's influence is what came along links (``received``) and an equal part of the rest.
    users = cut_lineage(retweet_users(retweets).select("user_id", F.lit(0.0).alias("before"), F.lit(0.0).alias("received")), "influence")
    number = users.count()
    rest, change = 1.0 / max(number, 1), 1.0
    while number and change > precision:
        now = users.select("user_id", (F.col("received") + rest).alias("influence"))
        passed = now.join(links, F.col("user_id") == F.col("source")).select(
            F.col("target").alias("user_id"), F.lit(0.0).alias("before"), (F.col("influence") * F.col("share")).alias("received")
        )
        kept = now.select("user_id", F.col("influence").alias("before"), F.lit(0.0).alias("received"))
        users = cut_lineage(
            passed.unionByName(kept).groupBy("user_id").agg(F.sum("before").alias("before"), F.sum("received").alias("received")),
            "influence",
        )
        rest = (1.0 - users.agg(F.sum("received")).first()[0]) / number
        change = users.agg(F.max(F.abs(F.col("received") + rest - F.col("before")) / F.col("before"))).first()[0]
    links.unpersist()
    return users.select("user_id", (F.col("received") + rest).alias("influence"))


def _one_sided(links: DataFrame) -> DataFrame:
    """Users with only incoming or only outgoing links; no circle leads through them."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("source").alias("user_id"), F.lit(True).alias("leaving")),
        F.struct(F.col("target").alias("user_id"), F.lit(False).alias("leaving")),
    )).alias("end"))
    return ends.groupBy("end.user_id").agg(F.min("end.leaving").alias("all"), F.max("end.leaving").alias("any")).where("all = any").select("user_id")


def _without(links: DataFrame, users: DataFrame) -> DataFrame:
    """Links that neither start nor end at one of the users."""
    return links.join(users.withColumnRenamed("user_id", "source"), "source", "left_anti").join(
        users.withColumnRenamed("user_id", "target"), "target", "left_anti").select("source", "target")


def _spread(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Every user's smallest label among those of all users from whom links lead to them.

    Only users whose label ``fell`` in the last round pass it on. Once they are few they are
    broadcast, so the links stay where they are.
    """
    changed = labels.where("fell").select("user_id", "label")
    while number := changed.count():
        senders = F.broadcast(changed) if number <= FEW_USERS else changed
        offered = links.join(senders, F.col("user_id") == F.col("source")).groupBy(F.col("target").alias("user_id")).agg(F.min("label").alias("offer"))
        labels = cut_lineage(
            labels.select("user_id", "label").join(offered, "user_id", "left").select(
                "user_id", F.least("label", "offer").alias("label"), (F.col("offer") < F.col("label")).alias("fell")),
            "labels",
        )
        changed = labels.where("fell").select("user_id", "label")
    return labels.select("user_id", "label")


def retweet_circles(retweets: DataFrame, trims: int = 3) -> DataFrame:
    """The circle of every user: those who reach them along links and whom they reach.

    A circle is named after its smallest user id. Users without incoming or outgoing links are
    in no circle but their own, so their links go first, a few times over. Every user then takes
    the smallest id from which links lead to them. A circle has one such label as a whole; in
    the group of a label, the circle of that user is everyone who also leads back to them. It is
    taken out with all links between groups, and the rest is searched again.
    """
    users = retweet_users(retweets)
    links = cut_lineage(retweet_links(retweets), "links")
    circles = []
    while True:
        for _ in range(trims):
            loose = cut_lineage(_one_sided(links), "one-sided-users")
            if loose.isEmpty():
                break
            links = cut_lineage(_without(links, loose), "links")
        if links.isEmpty():
            break
        # The first round needs no join: every user's label is their own id, and so is what they pass on.
        first = links.select(F.explode(F.array(
            F.struct(F.col("source").alias("user_id"), F.col("source").alias("label")),
            F.struct(F.col("target").alias("user_id"), F.least("source", "target").alias("label")),
        )).alias("end")).groupBy("end.user_id").agg(F.min("end.label").alias("label"))
        groups = _spread(cut_lineage(first.withColumn("fell", F.col("label") < F.col("user_id")), "labels"), links)
        source = groups.select(F.col("user_id").alias("source"), F.col("label").alias("group"))
        target = groups.select(F.col("user_id").alias("target"), F.col("label").alias("target_group"))
        inside = cut_lineage(
            links.join(source, "source").join(target, "target").where("group = target_group").select("source", "target"), "links"
        )
        # Backwards from the user after whom the group is named; all others start out of reach.
        back = inside.select(F.col("target").alias("source"), F.col("source").alias("target"))
        named_after = F.col("user_id") == F.col("label")
        start = groups.select("user_id", F.when(named_after, F.col("label")).otherwise(F.lit(2**63 - 1)).alias("label"), named_after.alias("fell"))
        found = cut_lineage(_spread(cut_lineage(start, "labels"), back).where(F.col("label") < 2**63 - 1), "circles")
        circles.append(found)
        links = cut_lineage(_without(inside, found.select("user_id")), "links")
    named = users.withColumn("circle", F.col("user_id"))
    for found in circles:
        named = named.join(found, "user_id", "left").select("user_id", F.coalesce("label", "circle").alias("circle"))
    named = cut_lineage(named, "circles")
    sizes = named.groupBy("circle").agg(F.count(F.lit(1)).alias("members"))
    return named.join(sizes, "circle").select("user_id", "circle", "members")
