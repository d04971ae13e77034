"""Scoring of texts by a language model that mixes bit predictors.

Each word belongs to one of 256 classes: frequent words have their own, the others share one by
their hash, and words seen at most once in training share the last. A text's probability is that
of its classes, bit by bit, times each word's share of its class. Every bit is predicted from
several contexts of up to three classes; each context has counts of its own, over all training
texts. The predictions are mixed in the logistic domain with weights that a gate selects. The
weights are learned from the training texts of each chunk of texts that is scored together, and each
text refines them after every token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.hashing import word_hashes
from tidemark.session import cut_lineage

END = np.uint64(0xE0D)
OWN, SHARED, RARE = 127, 127, 255
#: Texts with this many tokens share a vocabulary and look up their counts together.
CHUNK = 2_000_000
#: Contexts are dealt into a part for each so many training tokens, and this many at least.
PART, PARTS = 1_000_000, 128
#: A gate for each pair of levels of the counts in the contexts of two and of three classes.
CONTEXTS, LEVELS, GATES = 5, (3, 30), 9
#: Weights before any training, and how fast a text refines them.
FIRST, RATE = np.asarray([0.05, 0.2, 0.35, 0.1, 0.3]), 0.002
#: Tokens between two steps of learning, and texts scored side by side.
STEP, ABREAST = 8192, 4096
#: The counts that a byte can stand for: exact up to 32, then each an eighth above the one before.
KEPT = np.append(np.arange(32), np.round(32 * 1.125 ** np.arange(224)))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as codes of their chunk's vocabulary, and a row with each chunk's vocabulary."""
    chunk, texts, waiting = TaskContext.get().partitionId() << 32, [], 0

    def flush() -> pa.RecordBatch:
        words = np.concatenate([t[2] for t in texts])
        trains = np.repeat([t[1] for t in texts], [len(t[2]) for t in texts])
        vocabulary, codes = np.unique(words, return_inverse=True)
        counts = np.bincount(codes[trains], minlength=len(vocabulary))
        ends = np.cumsum([len(t[2]) for t in texts])
        packed = [pack(part.astype(np.uint32)) for part in np.split(codes, ends[:-1])]
        n = len(texts)
        return pa.RecordBatch.from_arrays([
            pa.array([chunk] * (n + 1), pa.int64()), pa.array([t[0] for t in texts] + [None], pa.int64()),
            pa.array([bool(t[1]) for t in texts] + [None], pa.bool_()), pa.array([t[3] for t in texts] + [0], pa.int64()),
            pa.array(packed + [None], pa.binary()), pa.array([None] * n + [vocabulary.view(np.int64)], pa.list_(pa.int64())),
            pa.array([None] * n + [counts], pa.list_(pa.int64()))], names=["chunk", "doc_id", "trains", "n_bytes", "codes", "words", "counts"])

    for batch in batches:
        for doc_id, text, trains in zip(*(batch.column(i).to_pylist() for i in range(3))):
            words = np.append(word_hashes(text or ""), END)
            texts.append((doc_id, trains, words, len((text or "").encode("utf-8", "replace"))))
            waiting += len(words)
            if waiting >= CHUNK:
                yield flush()
                chunk, texts, waiting = chunk + 1, [], 0
    if texts:
        yield flush()


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones."""
    planes = np.ascontiguousarray(numbers.reshape(-1, 1).view(np.uint8).T)
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).ravel()


def pairs(classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each context and token one number: the context's kind and classes, then the token's class.

    The contexts are nothing, the class before, the two before, the one before that, the three before.
    """
    now = classes.astype(np.uint64)
    at = np.arange(len(now)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    a, b, c = (np.where(at >= k, np.roll(now, k), np.uint64(256)) for k in (1, 2, 3))
    nine = np.uint64(9)
    found = (np.zeros_like(a), a, b << nine | a, b, (c << nine | b) << nine | a)
    return np.stack([(np.uint64(i << 27) | x) << np.uint64(8) | now for i, x in enumerate(found)])


def part_of(pair: np.ndarray, parts: int) -> np.ndarray:
    """The part that counts a pair; all pairs of a context have the same."""
    x = (pair >> np.uint64(8)) * np.uint64(0x9E3779B97F4A7C15)
    return ((x >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)


def path_counts(pair: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For sorted pairs, what their context came before in training, bit by bit of the class.

    Columns 0 to 7 count classes that have the same bit after the same first bits, columns 8 to 15
    those that have the other bit there. Each count is the place in KEPT of the nearest one.
    """
    paths = np.empty((len(pair), 9))
    for bits in range(9):
        node = pair >> np.uint64(8 - bits)
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        paths[:, bits] = np.repeat(np.add.reduceat(counts, starts), np.diff(np.append(starts, len(pair))))
    both = np.concatenate([paths[:, 1:], paths[:, :-1] - paths[:, 1:]], axis=1)
    return np.searchsorted((KEPT[1:] + KEPT[:-1]) / 2, both).astype(np.uint8)


def _count_pairs(parts: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A chunk's pairs and how often its training texts have them, in a row for each part."""
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.asarray(row["n_tokens"])
                trains = np.repeat(np.asarray(row["trains"], np.uint64), lengths)
                found = np.sort((pairs(np.frombuffer(row["classes"], np.uint8), lengths) << np.uint64(1) | trains).ravel())
                pair = found >> np.uint64(1)
                starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
                pair, counts = pair[starts], np.add.reduceat(found & np.uint64(1), starts).astype(np.uint32)
                part = part_of(pair, parts)
                order = np.argsort(part, kind="stable")
                here, firsts = np.unique(part[order], return_index=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(here, pa.int32()), pa.array([row["chunk"]] * len(here), pa.int64()),
                    pa.array([pack(x) for x in np.split(pair[order], firsts[1:])], pa.binary()),
                    pa.array([pack(x) for x in np.split(counts[order], firsts[1:])], pa.binary())], names=["part", "chunk", "pairs", "counts"])
    return count


def _total(table: pa.Table) -> pa.Table:
    """The counts of a part over all chunks, for each chunk in the order of its own pairs."""
    asked = [unpack(x.as_py(), np.uint64) for x in table.column("pairs")]
    counts = np.concatenate([unpack(x.as_py(), np.uint32) for x in table.column("counts")])
    pair, at = np.unique(np.concatenate(asked), return_inverse=True)
    paths = path_counts(pair, np.bincount(at, counts, len(pair)))
    answers = np.split(at, np.cumsum([len(x) for x in asked])[:-1])
    return pa.table({"part": table.column("part"), "chunk": table.column("chunk"), "paths": pa.array([pack(paths[x].T) for x in answers], pa.binary())})


def predictions(paths: np.ndarray, own: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """By pair and bit: the log odds of the bit that the class has, and the level of the count behind them.

    ``own`` is what the text itself has added to the counts of its bits.
    """
    same, other = paths[:, :8], paths[:, 8:]
    less = np.maximum(KEPT - own, 0)
    odds = np.log(less + 0.4).astype(np.float16)[same] - np.log(KEPT + 0.4).astype(np.float16)[other]
    seen = np.minimum(less, 100).astype(np.uint8)[same] + np.minimum(KEPT, 100).astype(np.uint8)[other]
    return odds, sum((seen >= level).astype(np.uint8) for level in LEVELS)


def learn(paths: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Weights by bit and gate that suit training tokens.

    ``at`` has the rows of ``paths`` for each token and context. A token's own count is taken off,
    as a text that is not in the counts has none. One Newton step follows each STEP tokens.
    """
    odds, levels = predictions(paths, own=1)
    weights = np.tile(FIRST, (8, GATES, 1))
    bend = np.tile(np.eye(CONTEXTS) * 20, (8, GATES, 1, 1))
    for first in range(0, len(at), STEP):
        mine = at[first:first + STEP]
        found, gates = odds[mine].astype(np.float32), levels[mine[:, 2]] * 3 + levels[mine[:, 4]]
        for k in range(8):
            order = np.argsort(gates[:, k], kind="stable")
            x = found[order, :, k]
            ends = np.cumsum(np.bincount(gates[:, k], minlength=GATES))
            for gate, (a, b) in enumerate(zip(np.append(0, ends), ends)):
                if a < b:
                    wrong = 1 / (1 + np.exp(np.clip(x[a:b] @ weights[k, gate].astype(np.float32), -20, 20)))
                    bend[k, gate] += (x[a:b] * (wrong * (1 - wrong))[:, None]).T @ x[a:b]
                    weights[k, gate] += np.linalg.solve(bend[k, gate], wrong @ x[a:b])
    return weights


def log2_chances(paths: np.ndarray, at: np.ndarray, lengths: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The log2 probability of each text's classes; each text refines its weights token by token."""
    odds, levels = predictions(paths)
    total, firsts = np.zeros(len(lengths)), np.cumsum(lengths) - lengths
    by_length = np.argsort(-lengths, kind="stable")
    for group in range(0, len(lengths), ABREAST):
        texts = by_length[group:group + ABREAST]
        weights = np.tile(start.astype(np.float32).reshape(-1, CONTEXTS), (len(texts), 1))
        rows = np.arange(len(texts) * 8).reshape(-1, 8) * GATES
        loss, left = np.zeros(len(texts)), len(texts)
        for i in range(lengths[texts[0]]):
            while lengths[texts[left - 1]] <= i:
                left -= 1
            mine = at[firsts[texts[:left]] + i]
            x = odds[mine].transpose(0, 2, 1).astype(np.float32)
            gate = rows[:left] + levels[mine[:, 2]] * 3 + levels[mine[:, 4]]
            own = weights[gate]
            mixed = np.clip((own * x).sum(axis=2), -20, 20)
            away = np.exp(-mixed)
            loss[:left] += np.log1p(away).sum(axis=1)
            weights[gate] = own + (np.float32(RATE) * away / (1 + away))[:, :, None] * x
        total[texts] = -loss
    return total / np.log(2)


def score_texts(docs: DataFrame, trains: str) -> DataFrame:
    """Score all texts by a model of those for which the SQL condition ``trains`` holds.

    Returns ``doc_id``, ``trains``, ``n_bytes``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts alone), ``score`` (by the model) and
    ``bits_per_byte``. Words are in lower case (A-Z); a text's end is a token. A null text is
    empty; a null condition is false; repeated rows are texts of their own.
    """
    rows = cut_lineage(docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.expr(trains), F.lit(False)).alias("trains")
    ).mapInArrow(_tokens, "chunk long, doc_id long, trains boolean, n_bytes long, codes binary, words array<long>, counts array<long>"), "tokens")
    # A word has one row in each chunk, so no word's rows are more than the chunks.
    by_word = Window.partitionBy("word")
    words = cut_lineage(
        rows.where("words IS NOT NULL").select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "w"))
        .select("chunk", "code", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
        .withColumns({"total": F.sum("n").over(by_word), "first": F.min("chunk").over(by_word) == F.col("chunk")}).drop("n"), "word-counts")
    once = words.where("first AND total > 0")
    n, v, n1, n2 = (x or 0 for x in once.agg(F.sum("total"), F.count("*"), F.sum((F.col("total") == 1).cast("long")), F.sum((F.col("total") == 2).cast("long"))).first())
    own = {row.word: i for i, row in enumerate(once.where("total > 1").orderBy(F.desc("total"), "word").limit(OWN).collect())}
    shared = F.pmod("word", F.lit(SHARED)) + OWN + 1
    listed = F.create_map(*[F.lit(x) for pair in own.items() for x in pair]) if own else F.create_map().cast("map<bigint,int>")
    kind = F.when(F.col("total") <= 1, RARE).otherwise(F.coalesce(F.try_element_at(listed, F.col("word")), shared)).cast("int")
    masses = {row["class"]: row.mass for row in once.groupBy(kind.alias("class")).agg(F.sum("total").alias("mass")).collect()}
    unseen = n1 / (n1 + 2 * n2) if n2 else 1.0 if not n1 else n1 / (n1 + 1)
    mass = np.ones(256)
    for c, m in masses.items():
        mass[c] = m

    def classify(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        total, kinds = np.zeros(len(known), np.int64), np.zeros(len(known), np.uint8)
        total[known["code"]], kinds[known["code"]] = known["total"], known["class"]
        base = np.log10(total + 0.5) - np.log10(n + 0.5 * (v + 1))
        share = np.where(total > 1, np.log10(np.maximum(total, 1) / mass[kinds]),
                         np.where(total == 1, np.log10(max(1 - unseen, 1e-9) / max(n1, 1)), np.log10(unseen)))
        codes = [unpack(c, np.uint32) for c in texts["codes"]]
        return pd.DataFrame({
            "chunk": texts["chunk"][:1], "doc_id": [list(texts["doc_id"])], "trains": [list(texts["trains"])], "n_bytes": [list(texts["n_bytes"])],
            "n_tokens": [[len(c) for c in codes]], "n_known": [[int((total[c] > 0).sum()) for c in codes]],
            "base_score": [[float(base[c].sum()) for c in codes]], "share": [[float(share[c].sum()) for c in codes]],
            "classes": [kinds[np.concatenate(codes)].tobytes()]})

    # Ids pass through pandas as text, which keeps nulls and large numbers apart.
    texts = rows.where("codes IS NOT NULL").select("chunk", F.col("doc_id").cast("string").alias("doc_id"), "trains", "n_bytes", "codes")
    by_text = "doc_id array<string>, trains array<boolean>, n_bytes array<long>, n_tokens array<long>, n_known array<long>, base_score array<double>, share array<double>"
    classed = cut_lineage(
        texts.groupBy("chunk").cogroup(words.select("chunk", "code", "total", kind.alias("class")).groupBy("chunk")).applyInPandas(
            classify, f"chunk long, {by_text}, classes binary"), "classes")
    parts = PARTS + n // PART
    counted = classed.select("chunk", "trains", "n_tokens", "classes").mapInArrow(_count_pairs(parts), "part int, chunk long, pairs binary, counts binary")
    answers = counted.groupBy("part").applyInArrow(_total, "part int, chunk long, paths binary")

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        lengths = np.asarray(row["n_tokens"])
        pair, at = np.unique(pairs(np.frombuffer(row["classes"], np.uint8), lengths), return_inverse=True)
        place = np.empty(len(pair), np.int32)  # of each pair among the answers, which are in order of part
        place[np.argsort(part_of(pair, parts), kind="stable")] = np.arange(len(pair), dtype=np.int32)
        at = place[at.reshape(CONTEXTS, -1)].T.copy()
        paths = np.concatenate([unpack(x.as_py(), np.uint8).reshape(16, -1).T for x in answers.sort_by("part").column("paths")])
        weights = learn(paths, at[np.repeat(row["trains"], lengths)])
        total = log2_chances(paths, at, lengths, weights) * np.log10(2) + np.asarray(row["share"])
        names = ["doc_id", "trains", "n_bytes", "n_tokens", "n_known", "base_score"]
        return pa.table([pa.array(row[x], chunk.schema.field(x).type.value_type) for x in names] + [pa.array(total)], names=[*names, "score"])

    result = classed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "doc_id string, trains boolean, n_bytes long, n_tokens long, n_known long, base_score double, score double")
    return result.withColumns({
        "doc_id": F.col("doc_id").cast("long"), "train_tokens": F.lit(n).cast("long"),
        "bits_per_byte": -F.col("score") / F.lit(float(np.log10(2))) / F.greatest("n_bytes", F.lit(1))})
