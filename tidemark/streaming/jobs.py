"""Streaming jobs. Each ``start_*`` function starts the queries of one job and
returns them; each ``read_*`` function reads the job's current result.

Static sides that need an aggregation (message copies, distinct registered
ids) are stored once when a job starts, so a micro-batch only scans them
instead of re-aggregating the static table every trigger.

Layout of ``out`` per job: result tables as named below, and one checkpoint
folder per query under ``out/_checkpoints``. Restarting a job with the same
``out`` resumes from its checkpoints without counting any row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import epoch_to_timestamp
from tidemark.operators.cascades import authored, edge_counts, paths_over_edges
from tidemark.operators.spend import parse_order_lines
from tidemark.operators.stock import registered_ids
from tidemark.schemas import STOCK_READINGS
from tidemark.session import cut_lineage
from tidemark.streaming.io import batch_writer, publish_after, read_appended, read_batches, read_latest, start


# Update-mode results store a compacted snapshot of the current table every
# this many micro-batches, bounding what a reader scans.
COMPACT_EVERY = 50


def _ckpt(out: str, name: str) -> str:
    return f"{out}/_checkpoints/{name}"


# Current amount per position -------------------------------------------------

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("position_id", T.LongType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("event_time", T.LongType()),
    ]
)


def start_current_amounts(readings: DataFrame, out: str, once: bool = True) -> list[StreamingQuery]:
    """Latest reading per position (greatest time, then greatest amount), any arrival order."""
    latest = (
        readings.where(F.col("position_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("position_id")
        .agg(F.max(F.struct(F.col("event_time").alias("t"), F.col("amount").alias("a"))).alias("m"))
        .select("position_id", F.col("m.a").alias("amount"), F.col("m.t").alias("event_time"))
    )
    writer = batch_writer(f"{out}/current", CURRENT_SCHEMA, ["position_id"], COMPACT_EVERY)
    return [start(latest, _ckpt(out, "current"), "update", writer, once)]


def read_current_amounts(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, f"{out}/current", CURRENT_SCHEMA, ["position_id"])


# Amount statistics per warehouse and product ----------------------------------

PRODUCT_STATS_SCHEMA = T.StructType(
    [
        T.StructField("warehouse", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("max_amount", T.DecimalType(18, 2)),
        T.StructField("min_amount", T.DecimalType(18, 2)),
        T.StructField("sum_amount", T.DecimalType(28, 2)),
        T.StructField("n_amounts", T.LongType()),
    ]
)


POSITION_STATS_SCHEMA = T.StructType(
    [T.StructField("position_id", T.LongType())] + PRODUCT_STATS_SCHEMA.fields[2:]
)


def start_amount_stats_by_product(
    readings: DataFrame, positions: DataFrame, out: str, once: bool = True
) -> list[StreamingQuery]:
    """Running max / min / sum / count of amounts per (warehouse, product).

    The stream is aggregated by position; only these statistics, one row per
    position, meet the register. Every registered row of a position counts.
    """
    spark = readings.sparkSession
    register = cut_lineage(
        positions.where(F.col("position_id").isNotNull()).select("position_id", "warehouse", "product"),
        "stream-static-register",
    )
    by_position = (
        readings.where(F.col("position_id").isNotNull())
        .groupBy("position_id")
        .agg(
            F.max("amount").alias("max_amount"),
            F.min("amount").alias("min_amount"),
            F.sum("amount").alias("sum_amount"),
            F.count("amount").alias("n_amounts"),
        )
    )

    def by_product(batch_id: int) -> DataFrame:
        current = read_latest(spark, f"{out}/positions", POSITION_STATS_SCHEMA, ["position_id"], upto=batch_id)
        return (
            register.join(current, "position_id")
            .groupBy("warehouse", "product")
            .agg(
                F.max("max_amount").alias("max_amount"),
                F.min("min_amount").alias("min_amount"),
                F.sum("sum_amount").cast("decimal(28,2)").alias("sum_amount"),
                F.sum("n_amounts").alias("n_amounts"),
            )
        )

    writer = publish_after(
        batch_writer(f"{out}/positions", POSITION_STATS_SCHEMA, ["position_id"], COMPACT_EVERY),
        by_product,
        batch_writer(f"{out}/stats", PRODUCT_STATS_SCHEMA, ["warehouse", "product"], COMPACT_EVERY),
    )
    return [start(by_position, _ckpt(out, "positions"), "update", writer, once)]


def read_amount_stats_by_product(spark: SparkSession, out: str) -> DataFrame:
    latest = read_latest(spark, f"{out}/stats", PRODUCT_STATS_SCHEMA, ["warehouse", "product"])
    mean = F.when(F.col("n_amounts") > 0, F.col("sum_amount").cast("double") / F.col("n_amounts"))
    return latest.select("warehouse", "product", "max_amount", "min_amount", mean.alias("avg_amount"))


# First-wave retweet counts ----------------------------------------------------

PAIR_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def start_first_wave_counts(
    retweets: DataFrame, messages: DataFrame, out: str, once: bool = True
) -> list[StreamingQuery]:
    """First-wave retweets per (author, message), against the fixed message table."""
    posts = cut_lineage(authored(messages), "stream-static-posts")
    # Counted by the stream's own key first: no raw row of a viral message is joined.
    counts = (
        retweets.where(F.col("user_id").isNotNull() & F.col("message_id").isNotNull())
        .groupBy("user_id", "message_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(posts, ["user_id", "message_id"])
        .select("user_id", "message_id", (F.col("rows") * F.col("copies")).alias("n"))
    )
    writer = batch_writer(f"{out}/first_wave", PAIR_COUNT_SCHEMA, ["user_id", "message_id"], COMPACT_EVERY)
    return [start(counts, _ckpt(out, "first_wave"), "update", writer, once)]


def read_first_wave_counts(spark: SparkSession, out: str) -> DataFrame:
    latest = read_latest(spark, f"{out}/first_wave", PAIR_COUNT_SCHEMA, ["user_id", "message_id"])
    return latest.select("user_id", "message_id", F.col("n").alias("first_wave_retweets"))


# Two-wave retweet path counts -------------------------------------------------

EDGE_KEYS = ["user_id", "subscriber_id", "message_id"]
EDGE_SCHEMA = T.StructType([T.StructField(name, T.LongType()) for name in [*EDGE_KEYS, "edges"]])
# Up to this many changed message ids (a few megabytes) are broadcast to pick the edges to recount.
MAX_CHANGED_IDS = 500_000


def start_retweet_counts(
    retweets: DataFrame, messages: DataFrame, out: str, once: bool = True
) -> list[StreamingQuery]:
    """Running first- plus second-wave path counts per (author, message), in any arrival order.

    The stream only counts equal retweets. After each batch, the messages it
    touched are counted anew from these edge counts, without listing a path;
    if it touched very many, all messages are.
    """
    spark = retweets.sparkSession
    posts = cut_lineage(authored(messages), "stream-static-posts")

    def totals(batch_id: int) -> DataFrame:
        edges = read_latest(spark, f"{out}/edges", EDGE_SCHEMA, EDGE_KEYS, upto=batch_id)
        batch = read_batches(spark, f"{out}/edges", EDGE_SCHEMA, after=batch_id - 1, upto=batch_id)
        changed = batch.select("message_id").distinct()
        if changed.count() <= MAX_CHANGED_IDS:
            edges = edges.join(F.broadcast(changed), "message_id", "left_semi")
        return paths_over_edges(posts, edges).withColumnRenamed("total_number_retweets", "n")

    writer = publish_after(
        batch_writer(f"{out}/edges", EDGE_SCHEMA, EDGE_KEYS, COMPACT_EVERY),
        totals,
        batch_writer(f"{out}/totals", PAIR_COUNT_SCHEMA, ["user_id", "message_id"], COMPACT_EVERY),
    )
    return [start(edge_counts(retweets), _ckpt(out, "edges"), "update", writer, once)]


def read_retweet_counts(spark: SparkSession, out: str) -> DataFrame:
    latest = read_latest(spark, f"{out}/totals", PAIR_COUNT_SCHEMA, ["user_id", "message_id"])
    return latest.select("user_id", "message_id", F.col("n").alias("total_number_retweets"))


# Customer spend from raw lines -------------------------------------------------

SPEND_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("total_spent", T.DecimalType(28, 2))]
)
UNUSABLE_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())]
)


def start_customer_spend(lines: DataFrame, out: str, once: bool = True) -> list[StreamingQuery]:
    """Running spend per customer, with unusable lines appended to ``out/unusable``."""
    parsed = parse_order_lines(lines)
    unusable = parsed.where(F.col("reason").isNotNull()).select("value", "reason")
    totals = (
        parsed.where(F.col("reason").isNull())
        .groupBy("customer_id")
        .agg(F.sum("price").alias("total_spent"))
    )
    totals_writer = batch_writer(f"{out}/totals", SPEND_SCHEMA, ["customer_id"], COMPACT_EVERY)
    return [
        start(unusable, _ckpt(out, "unusable"), "append", f"{out}/unusable", once),
        start(totals, _ckpt(out, "totals"), "update", totals_writer, once),
    ]


def read_customer_spend(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, f"{out}/totals", SPEND_SCHEMA, ["customer_id"])


def read_unusable_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/unusable", UNUSABLE_SCHEMA)


# Dropping repeated readings -----------------------------------------------------


def start_dedup_readings(readings: DataFrame, out: str, once: bool = True) -> list[StreamingQuery]:
    """Deliver each distinct reading once, however late its repeat arrives."""
    distinct = readings.select("position_id", "amount", "event_time").dropDuplicates()
    return [start(distinct, _ckpt(out, "distinct"), "append", f"{out}/distinct", once)]


def read_dedup_readings(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/distinct", STOCK_READINGS)


# Hourly reading statistics --------------------------------------------------------

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("readings", T.LongType()),
        T.StructField("total_amount", T.DecimalType(28, 2)),
    ]
)


def start_hourly_reading_stats(readings: DataFrame, out: str, once: bool = True) -> list[StreamingQuery]:
    """Readings and total amount per UTC hour of event time, late rows included."""
    hourly = (
        readings.where(F.col("event_time").isNotNull())
        .groupBy(F.window(epoch_to_timestamp(F.col("event_time")), "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("amount").alias("total_amount"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "readings",
            "total_amount",
        )
    )
    writer = batch_writer(f"{out}/hourly", HOURLY_SCHEMA, ["window_start"], COMPACT_EVERY)
    return [start(hourly, _ckpt(out, "hourly"), "update", writer, once)]


def read_hourly_reading_stats(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, f"{out}/hourly", HOURLY_SCHEMA, ["window_start"])


# Routing readings of unknown positions --------------------------------------------

ORPHAN_SCHEMA = T.StructType(STOCK_READINGS.fields + [T.StructField("reason", T.StringType())])


def start_orphan_routing(
    readings: DataFrame, positions: DataFrame, out: str, once: bool = True
) -> list[StreamingQuery]:
    """Quarantine readings of unknown positions; pass the others to ``out/registered``.

    One query writes both tables per micro-batch, each batch replacing any
    earlier attempt of itself, so a restart never duplicates a row.
    """
    known = cut_lineage(registered_ids(positions), "stream-static-register").withColumn(
        "_registered", F.lit(True)
    )
    flagged = readings.join(known, "position_id", "left").select(
        "position_id", "amount", "event_time",
        F.when(F.col("position_id").isNull(), F.lit("null_position"))
        .when(F.col("_registered").isNull(), F.lit("unregistered"))
        .alias("reason"),
    )
    quarantine = batch_writer(f"{out}/quarantine")
    registered = batch_writer(f"{out}/registered")

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        quarantine(batch.where(F.col("reason").isNotNull()), batch_id)
        registered(batch.where(F.col("reason").isNull()).drop("reason"), batch_id)
        batch.unpersist()

    return [start(flagged, _ckpt(out, "route"), "append", route, once)]


def read_orphan_readings(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", ORPHAN_SCHEMA).drop("batch_id")


def read_registered_readings(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/registered", STOCK_READINGS).drop("batch_id")


# Users reached by cascades ------------------------------------------------------------

LINK_SCHEMA = T.StructType([T.StructField(name, T.LongType()) for name in ("message_id", "node", "next_node")])
REACHED_SCHEMA = T.StructType([T.StructField(name, T.LongType()) for name in ("user_id", "message_id", "node")])


def start_cascade_reach(retweets: DataFrame, messages: DataFrame, out: str, once: bool = True) -> list[StreamingQuery]:
    """Running number of distinct users reached by each (author, message), in any arrival order.

    Reached users are stored. A batch first follows its own retweets from users reached before,
    then all stored retweets from the users found so, until none is new: a retweet that came
    before its connection to the author is followed once that arrives. Only messages of the
    batch are looked at, and nobody reached is looked for again.
    """
    spark = retweets.sparkSession
    authors = cut_lineage(
        messages.where("user_id IS NOT NULL AND message_id IS NOT NULL").select("user_id", "message_id", F.col("user_id").alias("node")).distinct(),
        "stream-static-authors",
    )
    links = retweets.where("user_id != subscriber_id AND message_id IS NOT NULL").select(
        "message_id", F.col("user_id").alias("node"), F.col("subscriber_id").alias("next_node")
    )
    store_links = batch_writer(f"{out}/links")

    def newly_reached(batch_id: int) -> DataFrame:
        new = read_batches(spark, f"{out}/links", LINK_SCHEMA, after=batch_id - 1, upto=batch_id)
        touched = cut_lineage(new.select("message_id").distinct(), "touched")
        touched = F.broadcast(touched) if touched.count() <= MAX_CHANGED_IDS else touched
        before = read_batches(spark, f"{out}/reached", REACHED_SCHEMA, upto=batch_id - 1).drop("batch_id")
        reached = authors.unionByName(before).join(touched, "message_id", "left_semi").select("user_id", "message_id", "node")
        stored = read_batches(spark, f"{out}/links", LINK_SCHEMA, upto=batch_id).join(touched, "message_id", "left_semi")
        frontier, follow, found = reached, new, None
        while True:
            next_users = frontier.join(follow, ["message_id", "node"]).select("user_id", "message_id", F.col("next_node").alias("node")).distinct()
            frontier = cut_lineage(next_users.join(reached, ["user_id", "message_id", "node"], "left_anti"), "reached")
            if found is not None and frontier.isEmpty():
                return found
            found = frontier if found is None else found.unionByName(frontier)
            reached, follow = reached.unionByName(frontier), stored

    def totals(batch_id: int) -> DataFrame:
        new = read_batches(spark, f"{out}/reached", REACHED_SCHEMA, after=batch_id - 1, upto=batch_id)
        new = cut_lineage(new.groupBy("user_id", "message_id").agg(F.count(F.lit(1)).alias("n")), "newly-reached")
        before = read_latest(spark, f"{out}/totals", PAIR_COUNT_SCHEMA, ["user_id", "message_id"], upto=batch_id - 1)
        same = before.join(new.select("user_id", "message_id"), ["user_id", "message_id"], "left_semi")
        return new.unionByName(same).groupBy("user_id", "message_id").agg(F.sum("n").alias("n"))

    follow_batch = publish_after(
        lambda batch, batch_id: store_links(batch.distinct(), batch_id), newly_reached, batch_writer(f"{out}/reached")
    )
    writer = publish_after(
        follow_batch, totals, batch_writer(f"{out}/totals", PAIR_COUNT_SCHEMA, ["user_id", "message_id"], COMPACT_EVERY)
    )
    return [start(links, _ckpt(out, "links"), "append", writer, once)]


def read_cascade_reach(spark: SparkSession, out: str) -> DataFrame:
    latest = read_latest(spark, f"{out}/totals", PAIR_COUNT_SCHEMA, ["user_id", "message_id"])
    return latest.select("user_id", "message_id", F.col("n").alias("reached"))


# Silent positions ------------------------------------------------------------------------

SILENCE_SECONDS = 604_800
WEEK_SCHEMA = T.StructType([T.StructField(name, T.LongType()) for name in ("position_id", "week", "first", "last")])
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("position_id", T.LongType()),
        T.StructField("alerts", T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("silent_since", "resumed_at")]))),
    ]
)


def start_silent_positions(readings: DataFrame, out: str, once: bool = True, silence: int = SILENCE_SECONDS) -> list[StreamingQuery]:
    """Alerts for positions without a reading for more than ``silence`` seconds of event time.

    The stream keeps the first and last reading of each position in every stretch of that length:
    a longer gap always lies between the last of one stretch and the first of another. After each
    batch the alerts of the positions that it touched are worked out anew, which withdraws those
    that a late reading disproves, and so are those of positions whose time ran out as the newest
    reading moved on.
    """
    spark = readings.sparkSession
    weeks = (
        readings.where("position_id IS NOT NULL AND event_time IS NOT NULL")
        .groupBy("position_id", F.floor(F.col("event_time") / silence).alias("week"))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    )

    def seen(upto: int) -> DataFrame:
        return read_latest(spark, f"{out}/weeks", WEEK_SCHEMA, ["position_id", "week"], upto=upto)

    def alerts(batch_id: int) -> DataFrame:
        current = cut_lineage(seen(batch_id), "weeks")
        now, earlier = (frame.agg(F.max("last")).first()[0] for frame in (current, seen(batch_id - 1)))
        touched = read_batches(spark, f"{out}/weeks", WEEK_SCHEMA, after=batch_id - 1, upto=batch_id).select("position_id")
        ran_out = current.groupBy("position_id").agg(F.max("last").alias("last")).where(
            (F.col("last") + silence < F.lit(now)) & (F.col("last") + silence >= F.lit(earlier))).select("position_id")
        following = F.lead("first").over(Window.partitionBy("position_id").orderBy("week"))
        gaps = current.join(touched.unionByName(ran_out).distinct(), "position_id").withColumn("next", following)
        silent = F.coalesce("next", F.lit(now)) > F.col("last") + silence
        found = F.when(silent, F.struct(F.col("last").alias("silent_since"), F.col("next").alias("resumed_at")))
        return gaps.groupBy("position_id").agg(F.collect_list(found).alias("alerts"))

    writer = publish_after(
        batch_writer(f"{out}/weeks", WEEK_SCHEMA, ["position_id", "week"], COMPACT_EVERY),
        alerts,
        batch_writer(f"{out}/alerts", ALERT_SCHEMA, ["position_id"], COMPACT_EVERY),
    )
    return [start(weeks, _ckpt(out, "weeks"), "update", writer, once)]


def read_silent_positions(spark: SparkSession, out: str) -> DataFrame:
    """One row for each silence; ``resumed_at`` is null while it lasts."""
    return read_latest(spark, f"{out}/alerts", ALERT_SCHEMA, ["position_id"]).select("position_id", F.inline("alerts"))
