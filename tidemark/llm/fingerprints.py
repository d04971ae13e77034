"""Document fingerprints that tell how much two versions of a text differ.

A fingerprint is an invertible Bloom lookup table: every paragraph's digest is XORed into one cell
of each of three blocks. Two tables of one size subtract cell by cell, which leaves the paragraphs
that only one version has; cells that hold a single digest give it away, taking it out uncovers
others, and so on. If that gets stuck, both tables are built again at twice the size.

To compare texts of any length, digests are first dealt into parts of a few by some of their bits,
and each part has a table of its own, so the work grows little faster than the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import text_or_empty
from tidemark.session import cut_lineage

#: A line is a paragraph; longer ones continue in pieces of this many characters.
PARAGRAPH = 240
#: Cells in a block of a fingerprint.
BLOCK = 16
#: Digests in a part when two versions are compared, and the blocks of the tables tried for it.
PART = 8
BLOCKS_TRIED = [8, 16, 32, 64]
ROUNDS = 40


def digests(text: Column) -> Column:
    """The text's distinct paragraphs as 48-bit digests with 16 bits that check them."""
    pieces = F.array_distinct(F.regexp_extract_all(text, F.lit(f"[^\\n]{{1,{PARAGRAPH}}}"), F.lit(0)))
    high = F.transform(pieces, lambda piece: F.shiftrightunsigned(F.xxhash64(piece), 16))
    return F.transform(high, lambda x: F.shiftleft(x, 16).bitwiseOR(F.xxhash64(x).bitwiseAND(F.lit(65535))))


def _slot(digest: str, cell: str, block: str) -> str:
    return f"(shiftrightunsigned({digest}, 16 + 16 * cast({cell} div {block} AS int)) & ({block} - 1)) = {cell} % {block}"


def table(units: str, block: str) -> str:
    """SQL for the cells of a table over an array of digests."""
    return (f"transform(sequence(0, 3 * {block} - 1), cell -> aggregate({units}, 0L,"
            f" (a, u) -> CASE WHEN {_slot('u', 'cell', block)} THEN a ^ u ELSE a END))")


def fingerprint(text: Column, units: str) -> Column:
    """The table as hexadecimal text, after a hash of the whole text: equal texts, equal fingerprints."""
    return F.concat_ws("", F.lpad(F.lower(F.hex(F.xxhash64(text))), 16, "0"),
                       F.transform(F.expr(table(units, str(BLOCK))), lambda cell: F.lpad(F.lower(F.hex(cell)), 16, "0")))


def _peeled(units: str) -> str:
    """SQL for how many digests are left over when equal ones cancel out, or null if peeling gets stuck."""
    pure = "array_distinct(filter(s.cells, c -> c != 0 AND (c & 65535) = (xxhash64(shiftrightunsigned(c, 16)) & 65535)))"
    return (
        f"aggregate(sequence(1, {ROUNDS}), struct({table(units, 'block')} AS cells,"
        f" cast(array() AS array<bigint>) AS found, cast(array() AS array<bigint>) AS pure),"
        # Odd rounds look for single digests, even ones take them out of the cells.
        f" (s, round) -> CASE WHEN round > 1 AND size(s.pure) = 0 THEN s"
        f" WHEN round % 2 = 1 THEN struct(s.cells AS cells, s.found AS found, {pure} AS pure) ELSE struct("
        f" transform(s.cells, (c, cell) -> aggregate(s.pure, c, (x, u) -> CASE WHEN {_slot('u', 'cell', 'block')} THEN x ^ u ELSE x END)) AS cells,"
        f" concat(array_except(s.found, s.pure), array_except(s.pure, s.found)) AS found, s.pure AS pure) END,"
        f" s -> CASE WHEN forall(s.cells, c -> c = 0) THEN size(s.found) END)"
    )


def _dealt(units: str, fan: str, shift: int) -> str:
    return f"transform(sequence(0, {fan} - 1), i -> filter({units}, u -> (shiftrightunsigned(u, {shift}) & 1023) % {fan} = i))"


def differing(a: str, b: str) -> str:
    """SQL for how many digests only one of two arrays has, recovered by peeling the subtracted tables.

    Digests are dealt twice, by bits that choose no cell. Should the largest table of a part get
    stuck, which takes digests that share all cells, its few digests are compared directly.
    """
    sizes = ", ".join(map(str, BLOCKS_TRIED))
    tried = f"aggregate(array({sizes}), cast(NULL AS int), (done, block) -> CASE WHEN done IS NOT NULL THEN done ELSE {_peeled('part')} END)"
    parts = f"flatten(transform({_dealt('t.units', 't.fan', 22)}, half -> {_dealt('half', 't.fan', 38)}))"
    return (
        f"transform(array(struct(concat({a}, {b}) AS units, cast(least(1024, greatest(1, ceil(sqrt((size({a}) + size({b})) / {PART})))) AS int) AS fan)),"
        f" t -> aggregate({parts}, 0, (n, part) -> n + CASE WHEN size(part) < 2 THEN size(part)"
        f" ELSE coalesce({tried}, 2 * size(array_distinct(part)) - size(part)) END))[0]"
    )


def likeness(a: str, b: str) -> Column:
    """Shared paragraphs over all paragraphs of two digest arrays, 0 to 1; two texts without any are alike."""
    both = f"(size({a}) + size({b}))"
    return F.expr(f"CASE WHEN {both} = 0 THEN 1D ELSE transform(array({differing(a, b)}), d -> cast({both} - d AS double) / ({both} + d))[0] END")


def with_next_text(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """(doc_id, text, next_text): each document with the one of the next lower id.

    The last is followed by the first; equal ids are ordered by the hash of their text, null ids
    come last. Documents are dealt into ranges of ids, and the first of each range is added to the
    range before it, so no range needs another and texts are shuffled once.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    bounds = sorted(set(texts.agg(F.percentile_approx("doc_id", shares, 100_000)).first()[0] or []))
    # Two levels of bounds: a document is compared with about twice the root of their number.
    step = max(1, round(len(bounds) ** 0.5))
    groups = [bounds[i:i + step] for i in range(0, len(bounds), step)] or [[0]]
    tops = F.array(*[F.lit(group[-1]) for group in groups[:-1]]) if len(groups) > 1 else F.array().cast("array<bigint>")
    above = F.size(F.filter(tops, lambda top: top < F.col("doc_id")))
    nested = F.array(*[F.array(*[F.lit(x).cast("long") for x in group]) for group in groups])
    within = F.size(F.filter(F.get(nested, above), lambda bound: bound < F.col("doc_id")))
    ranged = texts.withColumns({"range": F.when(F.col("doc_id").isNull(), -1).otherwise(above * (step + 1) + within), "order": F.xxhash64("text")})

    # The first document of each range, which is the last range's successor at the end.
    tops_of = ranged.groupBy("range").agg(F.max("doc_id").alias("top"))
    firsts = (
        ranged.join(F.broadcast(tops_of.withColumnRenamed("range", "_range")), (F.col("range") == F.col("_range")) & F.col("doc_id").eqNullSafe(F.col("top")))
        .withColumn("place", F.row_number().over(Window.partitionBy("range").orderBy("order"))).where("place = 1")
    )
    firsts = cut_lineage(firsts.select("doc_id", "text", "range", "order"), "range-firsts")
    known = sorted(row.range for row in firsts.select("range").collect())
    if not known:
        return texts.withColumn("next_text", F.lit(""))
    before = F.create_map(*[F.lit(x) for here, higher in zip(known, known[1:] + known[:1]) for x in (here, higher)])
    guests = firsts.withColumns({"range": before[F.col("range")], "guest": F.lit(True)})
    order = Window.partitionBy("range").orderBy("guest", F.col("doc_id").desc_nulls_last(), "order")
    return (
        ranged.withColumn("guest", F.lit(False)).unionByName(guests)
        .withColumn("next_text", F.lead("text").over(order)).where("NOT guest").select("doc_id", "text", "next_text")
    )


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint (doc_id, text, edited_text, next_text) and compare the text with both others."""
    split = versions.withColumns({"_a": digests(F.col("text")), "_b": digests(F.col("edited_text")), "_c": digests(F.col("next_text"))})
    marked = split.withColumns({"fingerprint": fingerprint(F.col("text"), "_a"), "edited_fingerprint": fingerprint(F.col("edited_text"), "_b")})
    return marked.withColumns({"near_edited": likeness("_a", "_b"), "near_next": likeness("_a", "_c")}).drop("_a", "_b", "_c")


def half_replaced(versions: DataFrame) -> DataFrame:
    """Add ``n_chars`` and ``edited_text``: the latter half of the text gives way to the next text's start."""
    half = F.floor(F.length("text") / 2).cast("int")
    return versions.withColumns({
        "n_chars": F.length("text").cast("long"),
        "edited_text": F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half)),
    })
