"""Removal of long passages that already occurred, within or across documents.

Every window of LENGTH bytes has an anchor, the smallest hash of the 32-byte strings in it, so equal
windows have equal anchors. Windows in a row with one anchor form a region. Anchors that occur once
are dropped, and equal regions count once. Only where unequal regions share an anchor is the text
itself compared, without the bytes around the anchor that no other region has there: a
Burrows-Wheeler transform of these parts is searched breadth first, which gives
the common prefixes of neighbouring suffixes in rising order and stops at LENGTH. What is left
without a shorter common prefix is a repeated window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import LINE_SLOTS, document_order, sized_broadcast, text_or_empty
from tidemark.llm.hashing import mix, range_hashes
from tidemark.session import cut_lineage

LENGTH, GRAM = 100, 32
#: Bytes of regions that one task searches at once.
GROUP_BYTES = 1_000_000
#: Unequal regions of one anchor that meet in one task. Those of commoner anchors are compared by
#: hash, over all tasks: first in runs of so many windows, then window by window where runs differ.
ANCHOR_REGIONS, RUN = 1_000, 9
#: The bits of a hash that hold a place instead where the least one is sought.
PLACES = np.uint64(2**30 - 1)


def regions(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, hashes, starts and lengths of a text's regions."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    at = np.arange(len(data) - GRAM + 1)
    grams = range_hashes(data, at, at + GRAM)
    least = (grams & ~PLACES) | at.astype(np.uint64)  # of equal hashes the first counts
    width, reach = LENGTH - GRAM + 1, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:len(least) - (width - reach)], least[width - reach:])
    anchor = (least & PLACES).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchor, prepend=-1))
    ends = np.append(starts[1:], len(anchor)) + LENGTH - 1
    return grams[anchor[starts]], range_hashes(data, starts, ends), starts, ends - starts


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array of a text whose suffixes all differ, by doubling the length compared."""
    _, rank = np.unique(text, return_inverse=True)
    step = 1
    while True:
        after = np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), rank.dtype))
        _, rank = np.unique(rank.astype(np.int64) * (len(text) + 1) + after, return_inverse=True)
        if rank.max() == len(text) - 1:
            return np.argsort(rank)
        step *= 2


def repeated_neighbours(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in order shares its first ``length`` symbols with the one before it.

    Starts with the interval of all suffixes and extends every interval to the left by each symbol
    in it. The end of a new interval has a common prefix of just the length reached, if none was
    found there before.
    """
    n = len(text)
    last = text[order - 1]
    back = np.empty(n, np.int64)
    back[np.argsort(last, kind="stable")] = np.arange(n)
    _, symbol = np.unique(last, return_inverse=True)
    known = np.zeros(n + 1, bool)
    known[[0, n]] = True
    first, width = np.zeros(1, np.int64), np.full(1, n, np.int64)
    for _ in range(length):
        inside = np.repeat(first - (np.cumsum(width) - width), width) + np.arange(width.sum())
        owner = np.repeat(np.arange(len(first)), width) * n + symbol[inside]
        place = np.argsort(owner, kind="stable")
        heads = np.flatnonzero(np.diff(owner[place], prepend=-1))
        first, width = back[inside[place[heads]]], np.diff(np.append(heads, len(place)))
        new = ~known[first + width]
        first, width = first[new], width[new]
        known[first + width] = True
        if not len(first):
            break
    return ~known[:n]


def later_windows(rows: list[tuple[int, int, bytes]], length: int = LENGTH) -> list[tuple[int, int, int]]:
    """(row, start, end) of what repeats an earlier window, in regions (document, start, bytes)."""
    sizes = np.asarray([len(r[2]) for r in rows])
    text = np.full(int(sizes.sum()) + len(rows), 0, np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(rows)), sizes + 1)
    offset = np.arange(len(text)) - begins[owner]
    inner = offset < sizes[owner]
    text[inner] = np.frombuffer(b"".join(r[2] for r in rows), np.uint8).astype(np.int64) + len(rows)
    text[~inner] = np.arange(len(rows))  # every region ends with a symbol of its own
    order = suffix_order(text)
    group = np.cumsum(~repeated_neighbours(text, order, length)) - 1
    documents = {d: i for i, d in enumerate(sorted({r[0] for r in rows}))}
    place = np.asarray([(documents[d] << 32) + start for d, start, _ in rows])[owner[order]] + offset[order]
    whole = offset[order] + length <= sizes[owner[order]]
    earliest = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group[whole], place[whole])
    found = np.sort(order[whole & (place > earliest[group])])
    heads = np.flatnonzero(np.diff(found, prepend=-2) != 1)
    tails = np.append(heads[1:], len(found)) - 1
    return [(int(owner[a]), int(rows[owner[a]][1] + offset[a]), int(rows[owner[a]][1] + offset[b] + length))
            for a, b in zip(found[heads], found[tails])] if len(found) else []


def anchor_places(found: list[bytes]) -> np.ndarray:
    """Where in each region its anchor starts."""
    sizes = np.asarray([len(r) for r in found])
    begins = np.cumsum(sizes) - sizes
    data = b"".join(found)
    at = np.arange(len(data) - GRAM + 1)
    least = range_hashes(data, at, at + GRAM) & ~PLACES | at.astype(np.uint64)
    least[at + GRAM > np.repeat(begins + sizes, sizes)[:len(at)]] = np.iinfo(np.uint64).max
    return (np.minimum.reduceat(least, begins) & PLACES).astype(np.int64) - begins


def shared_parts(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of what each region may share with another one that has its anchor.

    From the anchor on, and back from its end, a region has most in common with a neighbour in the
    order of these bytes. A window beyond that on either side occurs nowhere else.
    """
    anchor = anchor_places(found)

    def in_common(sides: list[bytes]) -> np.ndarray:
        table = np.array(sides, f"S{LENGTH}")
        order = np.argsort(table, kind="stable")
        letters = table[order].view(np.uint8).reshape(len(sides), LENGTH)
        differs = letters[1:] != letters[:-1]
        same = np.where(differs.any(axis=1), differs.argmax(axis=1), LENGTH)
        most = np.empty(len(sides), np.int64)
        most[order] = np.maximum(np.append(same, 0), np.append(0, same))
        return np.minimum(most, [len(s) for s in sides])

    after = in_common([r[a:] for r, a in zip(found, anchor)])
    before = in_common([r[:a + GRAM][::-1] for r, a in zip(found, anchor)])
    return anchor + GRAM - before, anchor + after


def _regions_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [regions(text.as_py().encode("utf-8", "replace")) for text in batch.column(2)]
        columns = [pa.array([f[i].view(np.int64) for f in found], pa.list_(pa.int64())) for i in range(4)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["row_key", "doc", "anchor", "region", "start", "length"])


def _compare(table: pa.Table) -> pa.Table:
    rows = sorted({(int(d), s, b) for d, s, b in zip(*(table.column(c).to_pylist() for c in ("doc", "start", "bytes")))})
    spans, parts, owners, known = [], [], [], set()
    for i, (first, last) in enumerate(zip(*(edge.tolist() for edge in shared_parts([r[2] for r in rows])))):
        if last - first >= LENGTH:
            doc, start, data = rows[i]
            if data[first:last] in known:
                spans.append((i, start + first, start + last))
            else:
                known.add(data[first:last])
                parts.append((doc, start + first, data[first:last]))
                owners.append(i)
    if len(parts) > 1:
        spans += [(owners[p], start, end) for p, start, end in later_windows(parts)]
    return pa.table({"doc": pa.array([str(rows[i][0]) for i, _, _ in spans], pa.string()), "region_start": pa.array([rows[i][1] for i, _, _ in spans], pa.int64()),
                     "start": pa.array([a for _, a, _ in spans], pa.int64()), "end": pa.array([b for _, _, b in spans], pa.int64())})


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of windows in regions, by how many bytes a window has before the anchor.

    ``shared`` is a hash of the bytes that all windows of a run have, also where a region has only
    some of them; ``whole`` is one of all bytes that the region's own windows there cover.
    """
    for batch in batches:
        found = batch.column("bytes").to_pylist()
        sizes = np.asarray([len(r) for r in found], np.int64)
        anchor = anchor_places(found) if found else sizes
        begins = np.cumsum(sizes) - sizes
        least, most = np.maximum(anchor + LENGTH - sizes, 0), np.minimum(anchor, LENGTH - GRAM)
        first = least // RUN
        counts = np.maximum(most // RUN - first + 1, 0)
        owner = np.repeat(np.arange(len(found)), counts)
        low = (first[owner] + np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]) * RUN
        high = np.minimum(low + RUN - 1, LENGTH - GRAM)
        at, start = begins[owner] + anchor[owner], batch.column("start").to_numpy()[owner]
        data, begin, end = b"".join(found), np.minimum(high, most[owner]), LENGTH - np.maximum(low, least[owner])
        columns = [start + anchor[owner], start + anchor[owner] - begin, start + anchor[owner] + end,
                   range_hashes(data, at - low, at + LENGTH - high).view(np.int64), range_hashes(data, at - begin, at + end).view(np.int64)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(owner)), pa.array(start), *map(pa.array, columns)],
            names=["doc", "region_start", "at", "start", "end", "shared", "whole"])


def _windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of texts (doc, region_start, start, bytes)."""
    for batch in batches:
        found = batch.column("bytes").to_pylist()
        sizes = np.asarray([len(r) for r in found], np.int64)
        counts = sizes - LENGTH + 1
        owner = np.repeat(np.arange(len(found)), counts)
        inner = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
        at = (np.cumsum(sizes) - sizes)[owner] + inner
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(owner)) for c in ("doc", "region_start")), pa.array(batch.column("start").to_numpy()[owner] + inner),
             pa.array(range_hashes(b"".join(found), at, at + LENGTH).view(np.int64))],
            names=["doc", "region_start", "start", "window"])


def _joined(spans: str) -> Column:
    """An array of (start, end) in order, with those that touch or overlap made one."""
    return F.expr(
        f"aggregate(sort_array({spans}), cast(array() AS array<struct<start: bigint, end: bigint>>), (done, s) ->"
        " CASE WHEN size(done) > 0 AND s.start <= done[greatest(size(done), 1) - 1].end"
        " THEN concat(slice(done, 1, size(done) - 1), array(struct(done[greatest(size(done), 1) - 1].start AS start,"
        " greatest(done[greatest(size(done), 1) - 1].end, s.end) AS end)))"
        " ELSE concat(done, array(struct(s.start AS start, s.end AS end))) END)")


def _place(start: str) -> Column:
    """A place in the order of all bytes."""
    return (F.col("doc").cast("decimal(20,0)") * F.lit(LINE_SLOTS).cast("decimal(11,0)") + F.col(start)).cast("decimal(38,0)")


def _later_by_hash(cut: DataFrame) -> DataFrame:
    """The spans of repeated windows in regions (doc, start, bytes) that share anchors.

    Most windows repeat or differ together with their neighbours. So runs of windows are counted
    first, and of equal ones only the earliest is looked at further: if other runs share the bytes
    that all its windows have, its windows are counted one by one.
    """
    cut = cut_lineage(cut.select("doc", "start", "bytes").where(F.length("bytes") >= LENGTH), "common-regions")
    runs = cut_lineage(
        cut.mapInArrow(_runs_of, "doc string, region_start long, at long, start long, end long, shared long, whole long"), "window-runs")
    wholes = cut_lineage(runs.groupBy("shared", "whole").agg(F.min(_place("at")).alias("first"), F.max(_place("at")).alias("last")), "distinct-runs")
    again = cut_lineage(wholes.where("first < last").select("whole", "first"), "repeated-runs")
    copies = runs.join(sized_broadcast(again), "whole").where(_place("at") > F.col("first")).select("doc", "region_start", "start", "end")

    unlike = wholes.groupBy("shared").agg(F.count("*").alias("n")).where("n > 1").select("shared")
    firsts = cut_lineage(wholes.join(sized_broadcast(cut_lineage(unlike, "unlike-runs")), "shared").select("whole", "first"), "first-runs")
    wanted = runs.join(sized_broadcast(firsts), "whole").where(_place("at") == F.col("first")).select("doc", "region_start", F.col("start").alias("from"), "end")
    by_region = cut_lineage(wanted.groupBy("doc", "region_start").agg(F.collect_set(F.struct("from", "end")).alias("wanted")), "wanted-runs")
    texts = cut.withColumnRenamed("start", "region_start").join(sized_broadcast(by_region), ["doc", "region_start"]).select(
        "doc", "region_start", "bytes", F.explode("wanted").alias("w")).select(
        "doc", "region_start", F.col("w.from").alias("start"),
        F.expr("substring(bytes, cast(w.from - region_start AS int) + 1, cast(w.end - w.from AS int))").alias("bytes"))
    windows = cut_lineage(texts.mapInArrow(_windows_of, "doc string, region_start long, start long, window long"), "windows")
    again = cut_lineage(
        windows.groupBy("window").agg(F.min(_place("start")).alias("first"), F.max(_place("start")).alias("last")).where("first < last").select("window", "first"), "repeated-windows")
    later = windows.join(sized_broadcast(again), "window").where(_place("start") > F.col("first"))
    spans = copies.union(later.select("doc", "region_start", "start", F.col("start") + LENGTH))
    spans = spans.groupBy("doc", "region_start").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return spans.select("doc", "region_start", F.explode(_joined("spans")).alias("s")).select("doc", "region_start", "s.start", "s.end")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(row_key, start, end): bytes covered by a window of LENGTH bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one. Spans may overlap.
    """
    slots = F.lit(LINE_SLOTS).cast("decimal(11,0)")
    texts = docs.select(F.xxhash64("doc_id", text_or_empty()).alias("row_key"), document_order().alias("doc"), text_or_empty().alias("text"))
    rows = cut_lineage(texts.mapInArrow(
        _regions_of, "row_key long, doc decimal(20,0), anchor array<long>, region array<long>, start array<long>, length array<long>"), "regions")
    anchors = rows.select(F.explode("anchor").alias("anchor")).groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    each = rows.select("row_key", "doc", F.explode(F.arrays_zip("anchor", "region", "start", "length")).alias("r")).select("row_key", "doc", "r.*")
    shared = cut_lineage(
        each.join(sized_broadcast(cut_lineage(anchors, "anchors")), "anchor")
        .withColumn("place", (F.col("doc") * slots + F.col("start")).cast("decimal(38,0)")), "shared-regions")
    distinct = cut_lineage(
        shared.groupBy("region").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.min("anchor").alias("anchor"), F.min("length").alias("length")), "distinct-regions")
    again = cut_lineage(distinct.where("first < last").select("region", "first"), "repeated-regions")
    copies = shared.join(sized_broadcast(again), "region").where("place > first").select("row_key", "start", (F.col("start") + F.col("length")).alias("end"))

    # Anchors with unequal regions: the first occurrence of each region is compared by its bytes.
    unlike = cut_lineage(distinct.groupBy("anchor").agg(F.count("*").alias("n"), F.sum("length").alias("bytes")).where("n > 1"), "unlike-anchors")
    groups = max(1, int((unlike.agg(F.sum("bytes")).first()[0] or 0) // GROUP_BYTES))
    common = F.col("n") > ANCHOR_REGIONS
    wanted = distinct.join(sized_broadcast(unlike.select("anchor", "n")), "anchor").select(
        F.floor(F.col("first") / slots).cast("decimal(20,0)").alias("doc"), (F.col("first") % slots).cast("long").alias("start"), "length",
        F.when(~common, F.pmod(F.xxhash64("anchor"), F.lit(groups))).alias("group"))
    by_doc = cut_lineage(wanted.groupBy("doc").agg(F.collect_list(F.struct("start", "length", "group")).alias("wanted")), "wanted-regions")
    cut = texts.join(sized_broadcast(by_doc, 100_000), "doc").select(
        "row_key", F.col("doc").cast("string").alias("doc"), F.encode("text", "utf-8").alias("data"), F.explode("wanted").alias("w")
    ).select("doc", "w.group", "w.start", F.expr("substring(data, cast(w.start AS int) + 1, cast(w.length AS int))").alias("bytes"))
    # Stored, as rare and common anchors both read it: the texts are moved to their regions once.
    cut = cut_lineage(cut, "unlike-regions")
    spans = cut.where("group IS NOT NULL").groupBy("group").applyInArrow(_compare, "doc string, region_start long, start long, end long")
    if unlike.where(common).limit(1).count():
        spans = spans.union(_later_by_hash(cut.where("group IS NULL")))
    spans = cut_lineage(spans, "region-spans")
    owners = spans.withColumn("first", _place("region_start")).select("first", "start", "end")
    firsts = shared.select("row_key", F.col("place").alias("first"))
    return copies.union(firsts.join(sized_broadcast(cut_lineage(owners, "span-owners")), "first").select("row_key", "start", "end"))


def dedup_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): each text's removed spans and the bytes that remain.

    Texts are UTF-8; a null one is empty. Spans are maximal and in order; ``kept`` may begin or end
    inside a character. Rows with the same id and text are one document and lose the same.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, list, list] = ([], [], [])
            for text, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, spans = text.encode("utf-8", "replace"), []
                for start, end in sorted((g["start"], g["end"]) for g in gone or []):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                edges = [0, *(x for span in spans for x in span), len(data)]
                out[0].append(len(data))
                out[1].append(spans)
                out[2].append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(out[0], pa.int64()), pa.array(out[1], pa.list_(pa.list_(pa.int64()))), pa.array(out[2], pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])

    # Regions in a row overlap; joined, they are a few spans for each document.
    spans = repeated_spans(docs).groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("gone"))
    gone = cut_lineage(spans.select("row_key", _joined("gone").alias("gone")), "passages")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"), F.xxhash64("doc_id", text_or_empty()).alias("row_key"))
    return keyed.join(sized_broadcast(gone, 100_000), "row_key", "left").select("doc_id", "text", "gone").mapInArrow(
        keep, "doc_id long, n_bytes long, spans array<array<long>>, kept binary")
