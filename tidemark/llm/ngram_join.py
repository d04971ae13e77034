"""Linking of documents whose sets of word n-grams overlap almost entirely.

Sets that are equal count once. Unequal sets within the bound differ in few n-grams, so if the
n-grams are dealt into more parts than that, by hash, some part is equal in both: sets that share a
part are candidates. Large sets would need many parts; they are candidates if they share four least
hashes in a row of 40 such rows, which two sets that overlap by four fifths miss once in 10^9 times.
Many candidates share one sentence and little else. Short counts of each set's n-grams show how much
two sets differ at least, so only sets near enough by these counts, directly or through others, meet
in bounded groups, where the n-grams that each two of them share are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import sized_broadcast
from tidemark.llm.components import components
from tidemark.llm.hashing import mix, shingles
from tidemark.session import cut_lineage

#: Most sets that a task compares at once.
GROUP = 1000
#: Rows of least hashes of a large set and hashes in each; smaller sets have at most as many parts.
ROWS, IN_ROW = 40, 4
#: Remainders by which a set's n-grams are counted at least, n-grams for each remainder at most, and
#: bytes of such counts that one task compares.
COUNTS, TO_COUNT, COUNT_BYTES = 128, 4, 6_000_000
#: N-grams counted at once, sets of an n-gram that are still paired one by one, and columns of a matrix.
AT_ONCE, FEW, COLUMNS = 4_000_000, 32, 4096
_FACTORS = mix(np.arange(1, ROWS * IN_ROW + 1, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=None)
def size_band(n: int, percent: int) -> tuple[int, int, int, int]:
    """The band of set sizes with ``n``: its number, its end (exclusive), its parts and spare parts.

    Two linked sets below the end differ in at most ``most`` n-grams, so more than ``spare`` of
    ``most + 1 + spare`` parts are equal. ``spare`` is such that few sets have more empty parts.
    """
    low, high, band = 1, 2, 0
    while n >= high:
        low, high, band = high, max(high + 1, high * 13 // 10), band + 1
    most = 2 * (high - 1) * (100 - percent) // (100 + percent)

    def emptier(spare: int) -> float:
        parts = most + 1 + spare
        return comb(parts, spare + 1) * ((parts - spare - 1) / parts) ** (low * percent / 100)

    spare = next((s for s in range(60) if emptier(s) < 1e-6), None)
    spare = min(range(60), key=emptier) if spare is None else spare
    return band, high, most + 1 + spare if most else 0, spare


def row_keys(grams: np.ndarray) -> np.ndarray:
    """A hash for each row of the set's least hashes under different hash functions."""
    hashed, step = mix(grams), max(1, (1 << 18) // len(grams))
    least = np.concatenate([(hashed * _FACTORS[i:i + step, None]).min(axis=1) for i in range(0, len(_FACTORS), step)])
    keys = np.arange(ROWS, dtype=np.uint64)
    for column in least.reshape(ROWS, IN_ROW).T:
        keys = mix(keys + column)
    return keys


def part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's parts or rows, for its band of sizes and for the next if partners may lie there.

    A set with more empty parts than can be spared has one more key, which all such sets share.
    """
    keys, rows = [], None
    _, high, _, _ = size_band(len(grams), percent)
    for size in [len(grams)] + [high] * (100 * len(grams) >= percent * high):
        band, _, parts, spare = size_band(size, percent)
        if parts > ROWS:
            rows = row_keys(grams) if rows is None else rows
            keys.append(mix(rows + np.uint64(band)))
        elif parts:
            part = (mix(grams) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            starts = np.flatnonzero(np.diff(part[order], prepend=-1))
            sums = np.add.reduceat(mix(grams[order] + np.uint64(1)), starts)
            keys.append(mix(sums + mix(part[order][starts].astype(np.uint64) + np.uint64(band << 32))))
            if parts - len(starts) > spare:
                keys.append(mix(np.asarray([band], np.uint64)))
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all of ``n`` sets that are joined by nearness; ``near`` compares one to others."""
    left, open_, links = np.arange(n), [], []
    while len(left):
        if not open_:
            open_, left = [int(left[0])], left[1:]
        a = open_.pop()
        found = near(a, left)
        if found.any():
            new = left[found].tolist()
            links += [(a, b) for b in new]
            open_, left = open_ + new, left[~found]
    return links


def count_shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets share, for sets in ascending order.

    N-grams of many sets are counted by a product of matrices, others by the pairs of their sets.
    Only some millions of n-grams are looked at together, from one range of hashes after the other.
    """
    n = len(sets)
    shared = np.zeros((n, n), np.float32)
    ranges = 1 + sum(map(len, sets)) // AT_ONCE
    edges = np.asarray([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    cuts = np.asarray([[0, *np.searchsorted(s, edges), len(s)] for s in sets])
    for low, high in zip(cuts.T, cuts.T[1:]):
        grams = np.concatenate([s[a:b] for s, a, b in zip(sets, low, high)])
        order = np.argsort(grams, kind="stable")
        grams, owner = grams[order], np.repeat(np.arange(n), high - low)[order]
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
        times = np.diff(np.append(starts, len(grams)))
        common = np.repeat(times > FEW, times)
        column = np.repeat(np.cumsum(times > FEW) - 1, times)[common]
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            a, b = np.searchsorted(column, [first, first + COLUMNS])
            table = np.zeros((n, int(column[b - 1]) + 1 - first), np.float32)
            table[owner[common][a:b], column[a:b] - first] = 1
            shared += table @ table.T
        grams, owner = grams[~common], owner[~common]
        for step in range(1, FEW):
            same = np.flatnonzero(grams[step:] == grams[:-step])
            if not len(same):
                break
            one, other = owner[same], owner[same + step]
            np.add.at(shared.reshape(-1), np.concatenate([one * n + other, other * n + one]), np.float32(1))
    return shared


def link_sets(sets: list[np.ndarray], known: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that join what the bound joins, but for sets whose classes ``known`` are equal already.

    Sets are ascending n-gram hashes; two link if their intersection is ``percent`` hundredths of
    their union or more.
    """
    shared, sizes = count_shared(sets), np.asarray([len(s) for s in sets])
    links = spanning_links(len(sets), lambda a, b: (100 + percent) * shared[a, b].astype(np.int64) >= percent * (sizes[a] + sizes[b]))
    return [(a, b) for a, b in links if known[a] != known[b]]


def gram_counts(grams: np.ndarray) -> bytes:
    """How many of a set's n-grams fall to each remainder, up to 255.

    Two sets differ in at least as many n-grams as these counts do in sum. Large sets have more
    remainders, doubled as often as needed: high counts are much alike in sets that share nothing.
    """
    width = COUNTS
    while width * TO_COUNT < len(grams):
        width *= 2
    return np.minimum(np.bincount((grams % np.uint64(width)).astype(np.int64), minlength=width), 255).astype(np.uint8).tobytes()


def level_counts(found: list[bytes]) -> np.ndarray:
    """The counts of several sets, a row each, by the remainders of the one that has fewest."""
    width = min(map(len, found))
    rows = [c if len(c) == width else np.minimum(np.frombuffer(c, np.uint8).reshape(-1, width).sum(axis=0), 255).astype(np.uint8).tobytes() for c in found]
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, width).astype(np.float32)


def _near_sets(meeting: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all sets of a group that may link, by their counts alone.

    ``meeting``: (bucket, group, set_id, class, n_shingles, counts).
    """

    def near(table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        group, ids, classes, sizes = (table.column(c).to_numpy() for c in ("group", "set_id", "class", "n_shingles"))
        counts = table.column("counts").to_pylist()
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])).tolist()
        found = set()
        for first, end in zip(starts, [*starts[1:], len(group)]):
            own, size = level_counts(counts[first:end]), sizes[first:end]
            ones = np.ones(own.shape[1], np.float32)
            links = spanning_links(end - first, lambda a, b: (100 + percent) * np.abs(own[b] - own[a]) @ ones <= (100 - percent) * (size[a] + size[b]))
            found.update((int(ids[first + a]), int(ids[first + b])) for a, b in links)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return meeting.groupBy("bucket").applyInArrow(near, "a long, b long").distinct()


def _joined(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) among the sets of each group; ``groups``: (group, set_id, rep, class)."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py() or "", width) for text in batch.column("text")]
            same = pa.array([_set_id(s) == i.as_py() for s, i in zip(sets, batch.column("set_id"))], pa.bool_())
            made = pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("groups", "set_id", "class")), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["groups", "set_id", "class", "grams"])
            yield made.filter(same)

    def link(table: pa.Table) -> pa.Table:
        rows = {i: (c, g) for i, c, g in zip(*(table.column(n).to_pylist() for n in ("set_id", "class", "grams")))}
        ids = sorted(rows)
        links = link_sets([np.frombuffer(rows[i][1], np.uint64) for i in ids], [rows[i][0] for i in ids], percent)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})

    members = groups.groupBy("rep", "set_id", "class").agg(F.collect_set("group").alias("groups"))
    members = sized_broadcast(cut_lineage(members, "members"), 300_000)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(members, F.col("doc_id").eqNullSafe(F.col("rep")))
    made = texts.select("text", "set_id", "class", "groups").mapInArrow(grams, "groups array<long>, set_id long, class long, grams binary").select(
        F.explode("groups").alias("group"), "set_id", "class", "grams")
    return cut_lineage(made.groupBy("group").applyInArrow(link, "a long, b long"), "set-links")


def _set_id(grams: np.ndarray) -> int | None:
    return int(mix(np.add.reduce(mix(grams)) + np.uint64(len(grams))).view(np.int64)) if len(grams) else None


def _in_blocks(members: DataFrame, group: str, pairs: bool) -> DataFrame:
    """Split groups of more than GROUP sets: in blocks, or in pairs of blocks so that all sets meet."""
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / GROUP).cast("long").alias("blocks"))
    dealt = members.join(sized_broadcast(cut_lineage(sizes, "group-sizes")), group).withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    if pairs:
        dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        dealt = dealt.withColumn("block", F.least("block", "with") * F.col("blocks") + F.greatest("block", "with"))
    return dealt.withColumn("group", F.xxhash64(group, "block"))


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, set_id, n_shingles, component_id) of each document.

    Documents link when their sets of distinct ``width``-word shingles (A-Z in lower case) have an
    intersection of at least ``percent`` hundredths of their union. ``component_id`` is the
    smallest id reachable by links, the document's own included. A text of fewer words is one
    shingle; one without words has none, links with nothing and keeps its own id. Rows with equal
    ids are documents of their own; null ids count for nothing in ``component_id``.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py() or "", width) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([part_keys(s, percent) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                pa.array([gram_counts(s) for s in sets], pa.binary())],
                names=["doc_id", "set_id", "n_shingles", "keys", "counts"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = cut_lineage(texts.mapInArrow(keyed, "doc_id long, set_id long, n_shingles long, keys array<long>, counts binary"), "set-keys")
    keys = rows.select("set_id", F.explode("keys").alias("key"))
    # Keys of one set alone are most of them. For the others, remember the smallest set.
    hubs = cut_lineage(
        keys.groupBy("key").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub != last").select("key", "hub"), "set-hubs")
    shared = cut_lineage(keys.join(sized_broadcast(hubs), "key").distinct(), "shared-keys")
    reps = cut_lineage(
        rows.join(sized_broadcast(cut_lineage(shared.select("set_id").distinct(), "candidates")), "set_id", "left_semi")
        .groupBy("set_id").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("counts").alias("counts")), "set-documents")
    named_by = reps.select("set_id", "rep")

    # First every set meets the smallest set it shares a part with, which links most copies.
    nearest = shared.groupBy("set_id").agg(F.min("hub").alias("hub"))
    blocks = _in_blocks(nearest, "hub", pairs=False)
    with_hub = blocks.select("group", "set_id").union(blocks.select("group", F.col("hub").alias("set_id"))).distinct()
    links = _joined(docs, with_hub.join(named_by, "set_id").withColumn("class", F.col("set_id")), width, percent)
    classes = components(links)

    # Then those that share a part but no class yet, if they are near enough by their counts.
    now = cut_lineage(
        shared.join(sized_broadcast(classes), F.col("set_id") == F.col("node"), "left")
        .select("key", "set_id", F.coalesce("component", "set_id").alias("class")), "classes")
    apart = cut_lineage(now.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high").select("key"), "apart")
    rest = cut_lineage(_in_blocks(now.join(sized_broadcast(apart), "key"), "key", pairs=True).select("group", "set_id", "class").distinct(), "apart-sets")
    meeting = rest.join(reps.drop("rep"), "set_id")
    buckets = 1 + (meeting.agg(F.sum(F.length("counts"))).first()[0] or 0) // COUNT_BYTES
    clusters = components(_near_sets(meeting.withColumn("bucket", F.pmod("group", F.lit(buckets))), percent))
    members = rest.select("set_id", "class").distinct().join(sized_broadcast(clusters), F.col("set_id") == F.col("node")).select("set_id", "class", "component")
    more = _joined(docs, _in_blocks(members, "component", pairs=True).join(named_by, "set_id").select("group", "set_id", "rep", "class"), width, percent)
    classes = components(links.union(more))

    named = rows.drop("keys", "counts").join(sized_broadcast(classes), F.col("set_id") == F.col("node"), "left").withColumn(
        "class", F.coalesce("component", "set_id")).drop("node", "component")
    named = cut_lineage(named, "set-classes")
    smallest = cut_lineage(
        named.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("_least"), F.count("*").alias("_n")).where("_n > 1").drop("_n"), "class-ids")
    return named.join(sized_broadcast(smallest), "class", "left").select(
        "doc_id", "set_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Documents without near-duplicates: of each component, the one with the smallest id stays.

    Rows that repeat that id are the same document and stay with it, as do documents without words
    and rows without an id. All columns are kept.
    """
    linked = link_documents(docs, width, percent)
    gone = cut_lineage(linked.where("doc_id != component_id").select(F.col("doc_id").alias("_gone")).distinct(), "near-copies")
    return docs.join(sized_broadcast(gone), F.col("doc_id") == F.col("_gone"), "left_anti")
