"""Removal of lines that repeat an earlier line, exactly or but for one word.

Two lines are near when one inserted, deleted or replaced word turns one into the other. Every
line that can have such a partner emits the hashes of all its variants with one word left out;
near lines meet on an equal hash. Only the earliest line of each hash is remembered, so a hash
shared by very many lines costs one aggregated row and no pairs. A later line goes only if its words
are compared with those of such an earliest line and differ in one word at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import LINE_SLOTS, SPACES, document_order, sized_broadcast, text_or_empty, words_of
from tidemark.session import cut_lineage


def _word_hash(offset: int) -> str:
    return f"aggregate(transform(words, (w, i) -> xxhash64(w, i + {offset})), 0L, (a, h) -> a ^ h)"


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line with a word: its document, number, text and the hash of its text."""
    return (
        docs.select(
            document_order().alias("doc"),
            F.xxhash64("doc_id", text_or_empty()).alias("row_key"),
            F.split(text_or_empty(), "\n").alias("lines"))
        .select("doc", "row_key", F.posexplode("lines").alias("line_no", "line"))
        .where(F.translate("line", SPACES, "") != "")
        .withColumn("full", F.xxhash64("line"))
        .withColumn("place", (F.col("doc") * F.lit(LINE_SLOTS).cast("decimal(11,0)") + F.col("line_no")).cast("decimal(38,0)"))
    )


def one_word_apart(a: str, b: str) -> Column:
    """Whether two columns of words differ by at most one inserted, deleted or replaced word."""
    differs = f"cast(array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false) AS int)"
    return F.expr(
        f"element_at(transform(array({differs}), p -> p = 0 OR"
        f" slice({a}, p + IF(size({a}) >= size({b}), 1, 0), size({a}) + 1) = slice({b}, p + IF(size({b}) >= size({a}), 1, 0), size({b}) + 1)), 1)")


def repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``row_key`` and ``line_no`` of each line that has an earlier equal or near line.

    Lines are compared over the input as it is, not over what remains of it. Near lines, compared by
    their words, count from ``min_words`` words on; shorter ones must be equal. Lines without a word
    never count. Rows with the same id and text are one document: their lines stay or go together.
    """
    lines = _lines(docs)
    # One word of difference leaves the first or the last half of the shorter line as it is.
    halves = {
        f"{side}{less}": F.expr(
            f"CASE WHEN n - {less} >= {min_words} THEN xxhash64('{side}', n - {less},"
            f" slice(words, {'1' if side == 'a' else f'n - (n - {less}) div 2 + 1'}, (n - {less}) div 2)) END")
        for side in "ab" for less in (0, 1)
    }
    distinct = cut_lineage(
        lines.withColumn("words", words_of(F.col("line"))).withColumn("n", F.size("words"))
        .select("full", "place", *[half.alias(name) for name, half in halves.items()])
        .groupBy("full").agg(F.min("place").alias("place"), F.max("place").alias("last"), *[F.min(name).alias(name) for name in halves]),
        "lines")
    parts = distinct.select("full", "place", F.explode(F.array(*halves)).alias("part")).where("part IS NOT NULL")
    shared = cut_lineage(parts.groupBy("part").agg(F.count("*").alias("n")).where("n > 1").select("part"), "halves")
    doubtful = cut_lineage(
        parts.join(sized_broadcast(shared), "part", "left_semi").select("full", "place").distinct()
        .select("full", "place", F.floor(F.col("place") / F.lit(LINE_SLOTS).cast("decimal(11,0)")).cast("decimal(20,0)").alias("doc"),
                (F.col("place") % F.lit(LINE_SLOTS).cast("decimal(11,0)")).cast("int").alias("line_no")), "doubtful")

    # Words of the lines in doubt, with the hashes of the line without each word in turn. A hash of
    # a word sequence is the XOR of its words' hashes with their positions, so that leaving out one
    # word is a running XOR up to it and, one position lower, from it on.
    texts = docs.select(document_order().alias("doc"), text_or_empty().alias("text")).join(
        sized_broadcast(doubtful.groupBy("doc").agg(F.collect_list(F.struct("line_no", "full", "place")).alias("wanted"))), "doc")
    wanted = cut_lineage(
        texts.select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
        .select("w.full", "w.place", F.expr("get(lines, w.line_no)").alias("line")).where("xxhash64(line) = full")
        .dropDuplicates(["full"]).select("full", "place", words_of(F.col("line")).alias("words")), "doubtful-lines")
    wanted = (
        wanted.withColumn("n", F.size("words")).withColumns({"whole": F.expr(_word_hash(0)), "shifted": F.expr(_word_hash(-1))}))
    before = Window.partitionBy("full").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    each = (
        wanted.select("full", "place", "n", "whole", "shifted", F.posexplode("words").alias("i", "word"))
        .withColumns({"here": F.expr("xxhash64(word, i)"), "lower": F.expr("xxhash64(word, i - 1)")})
        .withColumn("without", F.bit_xor("here").over(before).bitwiseXOR(F.col("here"))
                    .bitwiseXOR(F.col("shifted")).bitwiseXOR(F.bit_xor("lower").over(before)))
    )
    # The line with a gap at i equals another with that gap: one word replaced. The line without
    # its word i equals a whole shorter line: one word inserted or deleted.
    variants = each.select("full", "place", F.explode(F.array(
        F.struct(F.expr("xxhash64('gap', n, i, whole ^ here)").alias("key"), F.lit(False).alias("longer")),
        F.struct(F.expr("xxhash64('all', n - 1, without)").alias("key"), F.lit(True).alias("longer")))).alias("v")).select("full", "place", "v.*")
    whole = wanted.select("full", "place", F.expr("xxhash64('all', n, whole)").alias("key"), F.lit(False).alias("longer"))
    near = cut_lineage(variants.unionByName(whole), "variants")
    first = cut_lineage(
        near.groupBy("key").agg(
            F.min(F.when(~F.col("longer"), F.col("place"))).alias("plain"),
            F.min("place").alias("any"), F.max("place").alias("last"))
        .where("any < last AND plain IS NOT NULL"), "first")
    partners = cut_lineage(
        near.join(sized_broadcast(first), "key").withColumn("partner", F.expr("CASE WHEN longer THEN plain ELSE any END"))
        .where("place > partner").select("full", "partner").distinct(), "partners")
    late = cut_lineage(
        partners.join(wanted.select("full", "words"), "full")
        .join(wanted.select(F.col("place").alias("partner"), F.col("words").alias("earlier")), "partner")
        .where(one_word_apart("words", "earlier")).select("full").distinct(), "near-lines")

    # A near line goes with all its copies; an exact one keeps its earliest copy.
    repeats = cut_lineage(
        distinct.join(late.withColumn("near", F.lit(True)), "full", "left").where("near OR place < last")
        .select("full", F.when(F.col("near"), F.lit(-1).cast("decimal(38,0)")).otherwise(F.col("place")).alias("kept")), "repeats")
    return lines.select("row_key", "line_no", "full", "place").join(sized_broadcast(repeats), "full").where("place > kept").select("row_key", "line_no")


def dedup_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """Documents without their repeated lines, and ``n_removed_lines``; other columns stay.

    A document that loses nothing keeps its text unchanged (null stays null); one that loses every
    line has an empty text.
    """
    gone = cut_lineage(
        repeated_lines(docs, min_words).groupBy("row_key").agg(F.sort_array(F.collect_set("line_no")).alias("gone")), "repeated-lines")
    # The row itself is carried as one column, so that none of its names can clash with those here.
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", text_or_empty()).alias("row_key"))
    rest = F.expr(
        "element_at(transform(array(split(row.text, '\n')), lines ->"
        " array_join(transform(array_except(sequence(0, size(lines) - 1), gone), i -> lines[i]), '\n')), 1)")
    new = {"text": F.when(F.col("gone").isNotNull(), rest).otherwise(F.col("row.text")).alias("text")}
    return keyed.join(sized_broadcast(gone, 300_000), "row_key", "left").select(
        *[new.get(name, F.col("row")[name].alias(name)) for name in docs.columns if name != "n_removed_lines"],
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed_lines"))
