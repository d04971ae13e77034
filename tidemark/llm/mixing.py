"""Mixing of sources to target weights, with a limit on how often a document repeats.

Each source gets its share of the budget by weight. A source whose share exceeds ``max_epochs``
times its size is held at that limit and the excess goes to the others by weight, until none is
above. A source is then taken whole as often as its target allows; the rest is filled with
documents in the order of a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import sized_broadcast, text_or_empty, words_of
from tidemark.session import cut_lineage

#: Hash ranges into which each source is counted before the last documents are chosen.
RANGES = 1024


def target_sizes(sources: DataFrame, budget: float, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    Targets are in proportion to the weights except where ``max_epochs * source_size`` is less;
    they sum to ``budget``, or to all that the limits allow. Each round is one aggregate over the
    sources; the level only rises, so the rounds end.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        held = F.col("weight") * F.lit(level) >= limit
        row = sources.agg(
            F.sum(F.when(held, limit).otherwise(0.0)).alias("held"),
            F.sum(F.when(held, 0.0).otherwise(F.col("weight"))).alias("free")).first()
        if not row.free:
            return sources.withColumn("target", limit)
        raised = max(0.0, budget - row.held) / row.free
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        level = raised


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Add ``weight``: the given weights in turn, by source in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[place % len(weights)])


def _draw(seed: int) -> Column:
    """A place in the seeded order, from 0 to 2**63 - 1; equal rows share theirs."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 1)


def mix_documents(
    docs: DataFrame,
    share_of_size: float = 1.5,
    max_epochs: float = 2.0,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    seed: int = 17,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to each document.

    Sizes count words. ``copies`` is how often the mix holds the document, ``taken`` the words
    that makes. Documents without a source are a source of their own; texts without words have
    size 0 and come with the whole copies or with the draw, at no cost. Rows with the same id and
    text share their fate. The same seed gives the same mix, however the rows are partitioned.
    """
    sized = docs.withColumns({"size": F.size(words_of(text_or_empty())).cast("long"), "_draw": _draw(seed)})
    light = cut_lineage(sized.select("source", "size", "_draw", F.shiftright("_draw", 53).alias("range")), "mix-sizes")
    ranges = cut_lineage(light.groupBy("source", "range").agg(F.sum("size").alias("size")), "mix-ranges")
    sources = cut_lineage(repeating_weights(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "mix-sources")
    budget = share_of_size * (sources.agg(F.sum("source_size")).first()[0] or 0)
    planned = target_sizes(sources, budget, max_epochs).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(1).cast("int")
    ).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    planned = cut_lineage(planned.withColumnRenamed("source", "_source"), "mix-targets")
    same_source = F.col("source").eqNullSafe(F.col("_source"))

    # The range in which the rest is used up, then the document in it.
    by_range = Window.partitionBy("source").orderBy("range")
    last = (
        ranges.withColumn("upto", F.sum("size").over(by_range))
        .join(sized_broadcast(planned), same_source)
        .where("rest > 0 AND upto >= rest AND upto - size < rest")
        .select(F.col("source").alias("_source"), F.col("range").alias("_range"), (F.col("rest") - F.col("upto") + F.col("size")).alias("room"))
    )
    by_draw = Window.partitionBy("source", "range").orderBy("_draw")
    cuts = (
        light.join(sized_broadcast(cut_lineage(last, "mix-last")), same_source & (F.col("range") == F.col("_range")))
        .withColumn("upto", F.sum("size").over(by_draw))
        .groupBy("source", "range")
        .agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("room"), F.col("_draw"))).alias("cut"))
        .select(F.col("source").alias("_cut_source"), F.coalesce("cut", F.shiftleft("range", 53) - 1).alias("_cut"))
    )
    chosen = cut_lineage(
        planned.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
        .select("_source", "source_size", "target", "whole", F.coalesce("_cut", F.lit(-1)).alias("_cut")), "mix-cuts")
    return (
        sized.drop("source_size", "target", "whole").join(sized_broadcast(chosen), same_source, "left")
        .withColumn("copies", F.col("whole") + (F.col("_draw") <= F.col("_cut")).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("_source", "_draw", "_cut", "whole")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as ``copies`` says."""
    return mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("copies")
