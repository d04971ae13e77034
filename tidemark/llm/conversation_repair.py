"""Cheapest repair of conversations with blank, repeated, cut-off or misattributed turns.

A sound conversation is empty, or an optional system turn followed by pairs of user and assistant
turns. Every turn becomes one symbol, of its role and fault. What repairing a stretch of symbols
costs is a small matrix: from each state of the conversation before it to each state after it. The
matrix of two stretches together is the min-plus product of theirs, so stretches that recur in
many conversations (Re-Pair finds them and writes each as a rule of two parts) are worked out once.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.common import SPACES
from tidemark.session import cut_lineage

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
CUT_OFF_COST = 3
#: States: nothing yet, after a system, a user and an assistant turn. A conversation may end in the first or last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES, FAULTS = "sua?", ("none", "truncated", "blank", "duplicate")
#: Places in a row that are gathered before a conversation's symbols are.
STRETCH = 4096

Rope = str | tuple  # a string, or two ropes one after the other
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def spell(rope: Rope) -> Iterator[str]:
    """The letters of a rope, in order."""
    open_ = [rope]
    while open_:
        part = open_.pop()
        if isinstance(part, tuple):
            open_ += (part[1], part[0])
        else:
            yield from part


def precedes(a: Rope, b: Rope) -> bool:
    """Whether rope ``a`` comes first; equally cheap edits of the same turns never continue one another."""
    return a is not b and next((x < y for x, y in zip(spell(a), spell(b)) if x != y), False)


def turn_matrix(symbol: int) -> Matrix:
    """Cheapest edits of one turn, with what is inserted before it."""
    role, fault = ROLES[symbol // 4], FAULTS[symbol % 4]
    found: Matrix = {}
    for before in range(4):
        state, inserted = before, ""
        while len(inserted) < 3:
            choices = [(DELETE, state)]
            if fault in ("none", "truncated"):
                choices.append((REROLE, FOLLOWS[state]))
                if (role, state) == ("s", EMPTY):
                    choices.append((KEEP, SYSTEM))
                elif role == ROLES[FOLLOWS[state] - 1]:
                    choices.append((KEEP, FOLLOWS[state]))
            for edit, after in choices:
                cost = COST[INSERT] * len(inserted) + COST[edit] + CUT_OFF_COST * (fault == "truncated" and edit != DELETE)
                found[before, after] = min(found.get((before, after), (cost, "~")), (cost, inserted + edit))
            state, inserted = FOLLOWS[state], inserted + INSERT
    return found


def product(a: Matrix, b: Matrix) -> Matrix:
    """Cheapest edits of two stretches in a row; of equally cheap ones the first in ASCII order."""
    found: Matrix = {}
    for (before, middle), (cost, edits) in a.items():
        for after in range(4):
            if (middle, after) in b:
                more, rest = b[middle, after]
                best = found.get((before, after))
                if best is None or cost + more < best[0] or (cost + more == best[0] and precedes((edits, rest), best[1])):
                    found[before, after] = (cost + more, (edits, rest))
    return found


def re_pair(texts: list[bytes], first_rule: int) -> tuple[list[list[int]], list[tuple[int, int]]]:
    """Replace the most frequent pair of neighbouring symbols by a new one until none occurs twice.

    Returns the shortened texts and the two parts of each rule, numbered from ``first_rule``.
    """
    symbols = [symbol for text in texts for symbol in (-1, *text)] + [-1]
    before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)

    def note(i: int) -> tuple[int, int] | None:
        pair = symbols[i], symbols[after[i]]
        if -1 not in pair:
            places[pair].add(i)
            return pair
        return None

    for i in range(len(symbols) - 1):
        note(i)
    heap = [(-len(found), pair) for pair, found in places.items()]
    heapq.heapify(heap)
    rules: list[tuple[int, int]] = []
    while heap:
        count, pair = heapq.heappop(heap)
        now = len(places.get(pair, ()))
        if now < 2:
            continue
        if now != -count:
            heapq.heappush(heap, (-now, pair))
            continue
        rule, touched = first_rule + len(rules), set()
        rules.append(pair)
        for i in sorted(places.pop(pair)):
            j = after[i]
            if (symbols[i], symbols[j]) != pair:  # the pair before, of the same symbol twice, took it
                continue
            for k in (before[i], j):
                places.get((symbols[k], symbols[after[k]]), set()).discard(k)
            symbols[i], symbols[j] = rule, -2
            after[i] = after[j]
            before[after[i]] = i
            touched |= {note(before[i]), note(i)}
        for pair in touched - {None}:
            heapq.heappush(heap, (-len(places[pair]), pair))
    shortened: list[list[int]] = []
    i = 0
    while i < len(symbols) - 1:
        if symbols[i] == -1:
            shortened.append([])
        else:
            shortened[-1].append(symbols[i])
        i = after[i]
    return shortened, rules


def cheapest_edits(texts: list[bytes]) -> list[tuple[int, str]]:
    """For each conversation's symbols what its repair costs and the edits' initials."""
    matrices = [turn_matrix(symbol) for symbol in range(len(ROLES) * len(FAULTS))]
    shortened, rules = re_pair(texts, len(matrices))
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    found = []
    for text in shortened:
        parts = [matrices[symbol] for symbol in text] or [{(EMPTY, EMPTY): (0, "")}]
        while len(parts) > 1:
            parts = [product(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        ends = [(cost + COST[INSERT] * len(closing), edits, closing)
                for state, closing in ((EMPTY, ""), (SYSTEM, "II"), (USER, "I"), (ASSISTANT, ""))
                for cost, edits in [parts[0].get((EMPTY, state), (1 << 60, ""))]]
        least = min(ends, key=lambda end: end[0])[0]
        found.append((least, min("".join(spell(edits)) + closing for cost, edits, closing in ends if cost == least)))
    return found


def number_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turns with their ``place`` in order of conversation, turn, role and text; and the ``symbol`` at each place."""
    read = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")])
    placed = cut_lineage(read.orderBy("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "turns")
    first = placed.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    role = F.when(F.left("role", F.lit(1)).isin(*ROLES[:3]), F.instr(F.lit(ROLES), F.left("role", F.lit(1))) - 1).otherwise(3)
    known = placed.select("conv_id", "turn", "place", role.alias("role"), last.alias("last")).join(first, "place", "left")
    fault = F.when(F.col("last") == "", 2).when(F.col("first").isNull(), 3).when(~F.col("last").isin(".", "!", "?"), 1).otherwise(0)
    return placed, known.select("conv_id", "turn", "place", F.hex(F.col("role") * 4 + fault).alias("symbol"))


class Repaired(NamedTuple):
    """``conversations``: faults, cost and ``audit`` of each; ``turns``: conv_id, position, role and text."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repaired:
    """Repair each conversation of (conv_id, turn, role, text) at the least cost.

    Blank turns and those with an earlier turn's role and text go. Dropping a turn costs 4; giving it
    the role of user or assistant, or inserting an empty turn, 3; keeping one that is cut off (no
    full stop, question or exclamation mark at its end) 3 more. ``audit`` holds the edits' initials
    in order (Delete, Insert, Keep, Rerole); of equally cheap repairs the first in ASCII order is made.

    Turns are taken by number, nulls first, and equal numbers by role and text. A null role or text
    is one space, so the turn has no known role or is blank. A null conv_id is a conversation too.
    Other columns are ignored. Of a conversation one letter for each turn is gathered, never texts.
    """
    placed, known = number_turns(turns)
    stretch = known.groupBy("conv_id", F.floor(F.col("place") / STRETCH).alias("stretch")).agg(
        F.min("place").alias("place"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda turn: turn.symbol), "").alias("symbols"))
    whole = stretch.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "symbols"))).alias("stretches"))
    plan = cut_lineage(whole.mapInArrow(_plan, _rows(whole, "stretches", **dict.fromkeys(PLAN, "long"), audit="string")), "repairs")
    gaps = known.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    summary = plan.select("conv_id", *PLAN, "audit").join(gaps.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
    edits = cut_lineage(plan.select("conv_id", "stretches", "audit").mapInArrow(
        _outcome, _rows(plan, position="long", place="long", new_role="string")), "edits")
    kept = edits.where("place IS NOT NULL").join(placed.select("place", "role", "text"), "place").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = edits.where("place IS NULL").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return Repaired(summary, kept.unionByName(inserted))


PLAN = ("blank", "duplicate", "truncated", "illegal", "cost")


def _rows(df: DataFrame, *kept: str, **added: str) -> StructType:
    """Schema of ``conv_id`` and the kept columns of ``df``, then the added ones."""
    schema = StructType([df.schema[name] for name in ("conv_id", *kept)])
    for name, kind in added.items():
        schema.add(name, kind)
    return schema


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of faults, cost and audit of each conversation; those of a batch share their rules."""
    for batch in batches:
        texts = [bytes(int(symbol, 16) for part in parts for symbol in part["symbols"]) for parts in batch.column(1).to_pylist()]
        distinct = list(dict.fromkeys(texts))
        edits = dict(zip(distinct, cheapest_edits(distinct)))
        columns: dict[str, list] = {name: [] for name in (*PLAN, "audit")}
        for text in texts:
            faults = [symbol % 4 for symbol in text]
            roles = [ROLES[symbol // 4] for symbol in text]
            for name in PLAN[:3]:
                columns[name].append(faults.count(FAULTS.index(name)))
            columns["illegal"].append(sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])))
            columns["cost"].append(edits[text][0])
            columns["audit"].append(edits[text][1])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *[pa.array(values, pa.string() if name == "audit" else pa.int64()) for name, values in columns.items()]],
            names=["conv_id", "stretches", *columns])


def _outcome(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that each audit leaves: where they were, if anywhere, and the role they are given."""
    for batch in batches:
        kinds = (batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string())
        rows: list[tuple] = []
        for conv_id, parts, audit in zip(*[column.to_pylist() for column in batch.columns]):
            before = ((part["place"] + i, ROLES[int(symbol, 16) // 4]) for part in parts for i, symbol in enumerate(part["symbols"]))
            state, position = EMPTY, 0
            for edit in audit:
                place, role = (None, None) if edit == INSERT else next(before)
                if edit == DELETE:
                    continue
                state = SYSTEM if (edit, role, state) == (KEEP, "s", EMPTY) else FOLLOWS[state]
                rows.append((conv_id, position, place, None if edit == KEEP else ("user", "assistant")[state - USER]))
                position += 1
                if len(rows) == 20_000:
                    yield _batch(rows, kinds)
                    rows = []
        if rows:
            yield _batch(rows, kinds)


def _batch(rows: list[tuple], kinds: tuple) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=["conv_id", "position", "place", "new_role"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order of ``position``.

    A conversation passes through one task, turn by turn, as such a digest cannot be made in parts.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.schema.field(0).type), pa.array([d[1] for d in done])], names=["conv_id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.mapInArrow(digest, _rows(lines, sha256="string"))
