"""Packing of tokenised documents into training sequences of near-equal, full length.

Documents are taken in groups of a few hundred sequences. Whole sequences are cut off long
documents first; the remainders are spread over the group's other windows by multiway
differencing (Karmarkar and Karp): partial partitions whose window sizes differ most are merged,
the fullest windows of one with the emptiest of the other, until one partition is left. If its
fullest window exceeds the capacity, the group gets more windows. Groups lie within a task, so
nothing is shuffled and memory does not grow with the input.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: How the byte-level BPE vocabulary splits a text before it merges bytes.
BYTE_BPE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"

Encoder = Callable[[str], bytes]


def byte_bpe_encoder(tokenizer_file: str, ranks_file: str) -> Encoder:
    """A function from text to its token ids, as little-endian unsigned 32-bit numbers.

    ``ranks_file`` holds the vocabulary of ``tokenizer_file`` as ranks, which is several times
    faster to apply. A text is encoded in one call, as most distinct words are too rare for
    remembering their ids to pay. Texts with a special token's string are left to the tokenizer itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    fast = tiktoken.Encoding("ranks", pat_str=BYTE_BPE_SPLIT, mergeable_ranks=ranks, special_tokens={})
    whole = Tokenizer.from_file(tokenizer_file)
    special = [token.content for token in whole.get_added_tokens_decoder().values()]

    def encode(text: str) -> bytes:
        if any(token in text for token in special):
            return np.asarray(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.asarray(fast.encode_ordinary(text), "<u4").tobytes()

    return encode


def difference(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Spread items over ``windows`` of near-equal size: each window's size and items.

    A partition is a list of its non-empty windows, largest first; the rest are empty.
    """
    def spread(partition: list) -> int:
        return partition[0][0] - (partition[-1][0] if len(partition) == windows else 0)

    heap = [(-size, i, [(size, i, None)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        overlap = max(0, len(a) + len(b) - windows)
        kept, met = len(a) - overlap, len(b) - overlap
        merged = a[:kept] + b[:met] + [(x[0] + y[0], x, y) for x, y in zip(a[kept:], reversed(b[met:]))]
        merged.sort(key=lambda window: -window[0])
        heapq.heappush(heap, (-spread(merged), order, merged))
    filled = []
    for window in heap[0][2] if heap else []:
        items, open_ = [], [window]
        while open_:
            size, left, right = open_.pop()
            if right is None:
                items.append(left)
            else:
                open_ += [left, right]
        filled.append((window[0], items))
    return filled


def cut_group(lengths: list[int], capacity: int, fine: int) -> tuple[list[tuple[int, int, int]], list[list[int]]]:
    """Cut documents of these lengths into pieces and deal them to windows of at most ``capacity``.

    Returns the pieces (document, start, length) and each window's pieces. Every ``fine``-th
    remainder is cut into halves, quarters and so on: small pieces let the windows come out even.
    """
    pieces, windows, loose = [], [], []
    for doc, length in enumerate(lengths):
        start = 0
        while length - start >= capacity:
            windows.append([len(pieces)])
            pieces.append((doc, start, capacity))
            start += capacity
        step = length - start
        if doc % fine == 0:
            while step > 8:
                step = (step + 1) // 2
                loose.append(len(pieces))
                pieces.append((doc, start, step))
                start += step
                step = length - start
        if step:
            loose.append(len(pieces))
            pieces.append((doc, start, step))
    sizes = [pieces[i][2] for i in loose]
    count = -(-sum(sizes) // capacity)
    while loose:
        dealt = difference(sizes, count)
        over = max(size for size, _ in dealt)
        if over <= capacity:
            return pieces, windows + [[loose[i] for i in items] for _, items in dealt]
        count = max(count + 1, count * over // capacity)
    return pieces, windows


def pack_documents(
    docs: DataFrame,
    make_encoder: Callable[[], Encoder],
    capacity: int = 1024,
    end_id: int = 0,
    group_tokens: int = 1 << 18,
    fine: int = 4,
) -> DataFrame:
    """Pieces of all documents, dealt to sequences of at most ``capacity`` tokens.

    Each document is its text's ids, then ``end_id``; a null or empty text is ``end_id`` alone.
    One row a piece: its sequence and offset there, its document, where it starts there, its
    length, the document's length and the ids (little-endian unsigned 32-bit). Repeated rows and
    rows without an id are documents of their own. Only ``doc_id`` and ``text`` are read.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = make_encoder(), TaskContext.get().partitionId() << 36
        group: list[tuple[int | None, bytes]] = []
        waiting = 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            pieces, windows = cut_group([len(ids) // 4 for _, ids in group], capacity, fine)
            rows: list[tuple] = []
            for window in windows:
                offset = 0
                for i in window:
                    doc, start, length = pieces[i]
                    doc_id, ids = group[doc]
                    rows.append((sequence, offset, doc_id, start, length, len(ids) // 4, ids[4 * start:4 * (start + length)]))
                    offset += length
                sequence += 1
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = [column.split()[0] for column in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                group.append((doc_id.as_py(), encode(text.as_py() or "") + end))
                waiting += len(group[-1][1]) // 4
                if waiting >= group_tokens:
                    yield flush()
                    group, waiting = [], 0
        if group:
            yield flush()

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text").mapInArrow(pack, PIECES)
