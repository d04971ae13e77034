"""Stretches of a text that repeat the same few words over and over.

A run of period q is a longest stretch of words in which words q apart are equal, q being its
smallest such distance. Every run holds a Lyndon word of its period: one that is smaller than all
its own endings, in the order of the words or in the reverse order. Such words are read off a
suffix tree, one for each order. The tree and that of the reversed text then tell how far the
period reaches to either side: what two places have in common is the depth of their lowest shared
ancestor, found in constant time.

The trees are built over those parts of a document in which every five words recur nearby. A run
with four repeats or more lies within one such part, and most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from tidemark.llm.hashing import mix

RUNS = "array<struct<start: long, length: long, period: long>>"
_GRAM = 5  # what a run of six words or more, and of four repeats or more, holds at least twice


def suffix_tree(text: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ukkonen's tree of a text whose last symbol occurs once: each node's parent, symbol and edge length.

    Node 0 is the root. An edge to a leaf runs to the text's end.
    """
    width, size = max(text) + 1, len(text)
    first, last, link = [0], [0], [0]
    children: dict[int, int] = {}
    node = edge = length = waiting = 0
    for i, symbol in enumerate(text):
        waiting += 1
        made = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + text[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(first)
                first.append(i)
                last.append(size)
                link.append(0)
                if made:
                    link[made] = node
                    made = 0
            else:
                span = last[child] - first[child]
                if length >= span:
                    node = child
                    edge += span
                    length -= span
                    continue
                middle = first[child] + length
                if text[middle] == symbol:
                    length += 1
                    if made:
                        link[made] = node
                    break
                inner = len(first)
                first += (first[child], i)
                last += (middle, size)
                link += (0, 0)
                children[key] = inner
                children[inner * width + text[middle]] = child
                children[inner * width + symbol] = inner + 1
                first[child] = middle
                if made:
                    link[made] = inner
                made = inner
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    count = len(children)
    keys = np.fromiter(children.keys(), np.int64, count)
    nodes = np.fromiter(children.values(), np.int64, count)
    parents, symbols = np.zeros(count + 1, np.int64), np.zeros(count + 1, np.int64)
    parents[nodes], symbols[nodes] = keys // width, keys % width
    return parents, symbols, np.array(last) - np.array(first)


def tour(tree: tuple[np.ndarray, np.ndarray, np.ndarray], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Walk round the tree, children by the order of their symbols.

    Returns the rank of each suffix among the leaves, and for each leaf the depth of the highest
    node that the walk passed since the leaf before: their lowest shared ancestor.
    """
    parents, symbols, spans = tree
    by_parent = np.lexsort((-order[symbols[1:]], parents[1:])) + 1
    starts = np.searchsorted(parents[by_parent], np.arange(len(parents) + 1)).tolist()
    below, lengths = by_parent.tolist(), spans.tolist()
    leaves, highest = [], []
    low, open_ = 0, [(child, 0) for child in below[:starts[1]]]
    while open_:
        node, depth = open_.pop()
        if depth < low:
            low = depth
        depth += lengths[node]
        begin, end = starts[node], starts[node + 1]
        if begin == end:
            leaves.append(depth)
            highest.append(low)
            low = depth
        else:
            open_ += [(child, depth) for child in below[begin:end]]
    ranks = np.empty(len(leaves), np.int64)
    ranks[len(leaves) - np.array(leaves)] = np.arange(len(leaves))
    return ranks, np.array(highest)


class CommonLengths:
    """How many symbols two suffixes have in common, for many pairs at once."""

    def __init__(self, ranks: np.ndarray, highest: np.ndarray):
        self.ranks, self.least = ranks, [highest]
        while 2 << len(self.least) - 1 <= len(highest):
            step, last = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.ranks[a], self.ranks[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return found


def next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each suffix, where the next smaller one starts: the end of the longest Lyndon word there."""
    ends, open_, values = [len(ranks)] * len(ranks), [], ranks.tolist()
    for i, rank in enumerate(values):
        while open_ and values[open_[-1]] > rank:
            ends[open_.pop()] = i
        open_.append(i)
    return np.array(ends)


def recurring_parts(words: np.ndarray, repeats: int) -> list[tuple[int, int]]:
    """Parts (start, end) outside which no run of so many repeats has any word.

    Each five words of a run recur one period away, and the period is at most the run's length
    through ``repeats``. Equal hashes of different words only make a part longer.
    """
    places = len(words) - _GRAM + 1
    if places < 2:
        return []
    grams = np.zeros(places, np.uint64)
    for i in range(_GRAM):
        grams = mix(grams + words[i:i + places].astype(np.uint64) + np.uint64(i + 1))
    order = np.argsort(grams, kind="stable")
    gap = np.where(grams[order[1:]] == grams[order[:-1]], order[1:] - order[:-1], len(words))
    nearest = np.empty(places, np.int64)
    nearest[order] = np.minimum(np.append(gap, len(words)), np.insert(gap, 0, len(words)))
    near = nearest * repeats <= len(words)
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], near, [False]])))
        starts, ends = edges[::2], edges[1::2]
        spans = np.repeat(ends - starts + _GRAM - 1, ends - starts)
        lost = nearest[near] * repeats > spans
        if not lost.any():
            return list(zip(starts.tolist(), (ends + _GRAM - 1).tolist()))
        near[np.flatnonzero(near)[lost]] = False


def runs_of(words: np.ndarray, min_words: int = 6, repeats: int = 4) -> np.ndarray:
    """The runs of a text given as word numbers: rows of start, length and period, in that order.

    Only runs of at least ``min_words`` words and ``repeats`` periods are returned.
    """
    parts = recurring_parts(words, repeats)
    if not parts:
        return np.empty((0, 3), np.int64)
    # The parts one after the other, each closed by a symbol of its own that precedes all words.
    _, numbers = np.unique(np.concatenate([words[start:end] for start, end in parts]), return_inverse=True)
    cuts = np.cumsum([end - start for start, end in parts])
    text = np.insert(numbers + len(parts), cuts, np.arange(len(parts)))
    places = np.insert(np.concatenate([np.arange(start, end) for start, end in parts]), cuts, -1)
    size, is_word = len(text), places >= 0
    tree = suffix_tree(text.tolist())
    upward = np.arange(text.max() + 1)
    downward = np.where(upward < len(parts), upward, len(upward) + len(parts) - upward)
    ranks, highest = tour(tree, upward)
    ahead = CommonLengths(ranks, highest)
    backwards = np.append(text[-2::-1], text[-1])
    behind = CommonLengths(*tour(suffix_tree(backwards.tolist()), upward))
    starts = np.flatnonzero(is_word)
    starts, ends = np.concatenate([[starts, next_smaller(order)[starts]] for order in (ranks, tour(tree, downward)[0])], axis=1)
    periods = ends - starts
    before = behind(size - 1 - starts, size - 1 - ends)
    lengths = before + periods + ahead(starts, ends)
    found = lengths >= np.maximum(min_words, repeats * periods)
    return np.unique(np.stack([places[(starts - before)[found]], lengths[found], periods[found]], axis=1), axis=0)


def without_repeats(words: list, runs: np.ndarray) -> list:
    """The words that no run holds beyond its first period."""
    if not len(runs):
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def collapse_runs(docs: DataFrame, min_words: int = 6, repeats: int = 4) -> DataFrame:
    """Documents with their periodic ``runs`` and the text ``collapsed`` to one period of each.

    Words lie between ASCII white space; ``collapsed`` joins the kept ones by single spaces. Runs
    are sorted by start, then period. A null or empty text has no runs and an empty ``collapsed``.
    Repeated rows are documents of their own. All columns stay; ``runs`` and ``collapsed`` replace
    columns of the same name in any case. Nothing is shuffled.
    """
    if repeats < 4 or min_words < 6:
        raise ValueError("runs of fewer than four repeats or six words are not searched for")
    kept = [name for name in docs.columns if name.lower() not in ("runs", "collapsed")]
    schema = docs.select(kept).schema.add("runs", DataType.fromDDL(RUNS)).add("collapsed", "string")
    text_at = [name.lower() for name in kept].index("text")
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(text_at):
                words = (text.as_py() or "").encode().split()
                known: dict[bytes, int] = {}
                found = runs_of(np.array([known.setdefault(word, len(known)) for word in words], np.int64), min_words, repeats)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found.tolist()])
                texts.append(b" ".join(without_repeats(words, found)).decode())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(runs, run_type), pa.array(texts, pa.string())], names=[*kept, "runs", "collapsed"])

    return docs.select(kept).mapInArrow(collapse, schema)
