"""A text quality classifier: a linear support vector machine over Naive Bayes features.

Features say which n-grams of bytes occur in a text, each scaled by the logarithm of how much
likelier it is in good texts than in bad ones. The machine is fitted by dual coordinate descent on
a bounded sample of labelled texts; every text is then scored where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Hashed n-grams have this many bits; n-grams are 1 to 4 bytes long.
BITS, LONGEST = 18, 4


def mark_repeats(text: str) -> str:
    """Write a word that equals the one before it as one control character."""
    words = text.split(" ")
    if any(map(eq, words, islice(words, 1, None))):
        return " ".join([words[0], *("\x01" if a == b else b for a, b in zip(words, islice(words, 1, None)))])
    return text


def ngrams(text: str, place: np.ndarray) -> np.ndarray:
    """The distinct hashed n-grams of a whole text. ``place`` is scratch space of 2**BITS numbers."""
    data = np.frombuffer(mark_repeats(text).encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    found, gram = [], np.zeros(len(data), np.uint32)
    for n in range(min(LONGEST, len(data))):
        gram = gram[:len(data) - n] * np.uint32(257) + data[n:] + np.uint32(1)
        found.append((gram * np.uint32(2654435761)) >> np.uint32(32 - BITS))
    if not found:
        return np.zeros(0, np.uint32)
    every = np.concatenate(found)
    at = np.arange(len(every), dtype=np.int32)
    place[every] = at
    return every[place[every] == at]


@dataclass(frozen=True)
class QualityModel:
    """``ratios`` scale the n-grams; ``weights`` and ``bias`` are the fitted plane."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, grams: np.ndarray) -> float:
        """From 0 to 1; a half lies on the plane."""
        values = self.ratios[grams]
        length = float(np.sqrt(values @ values)) or 1.0
        margin = float(values @ self.weights[grams]) / length + self.bias
        return float(1 / (1 + np.exp(-2 * np.clip(margin, -50, 50))))


def fit(samples: list[tuple[np.ndarray, int]], smoothing: float = 1.0, cost: float = 1.0, passes: int = 12, seed: int = 0) -> QualityModel:
    """Fit the model to (n-grams, label) samples; both classes weigh the same.

    Without samples of both classes, every text scores as the only class known, or a half.
    """
    counts = np.full((2, 1 << BITS), smoothing)
    for grams, label in samples:
        counts[label][grams] += 1
    n = [sum(label == k for _, label in samples) for k in (0, 1)]
    weights, ratios = np.zeros(1 << BITS), np.zeros(1 << BITS)
    if not all(n):
        return QualityModel(ratios, weights, float(np.sign(n[1] - n[0])))
    ratios = np.log(counts[1] / (n[1] + 2 * smoothing)) - np.log(counts[0] / (n[0] + 2 * smoothing))
    rows = []
    for grams, label in samples:
        values = ratios[grams]
        rows.append((grams, values / (np.sqrt(values @ values) or 1.0), 2 * label - 1, cost * len(samples) / (2 * n[label])))
    dual, bias, rng = np.zeros(len(rows)), 0.0, np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            grams, values, sign, most = rows[i]
            slope = sign * (values @ weights[grams] + bias) - 1
            step = min(max(dual[i] - slope / 2, 0.0), most) - dual[i]  # each row has length 1, and 1 for the bias
            if step:
                dual[i] += step
                weights[grams] += step * sign * values
                bias += step * sign
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), float(bias))


def train_quality_model(docs: DataFrame, labels: DataFrame, most_samples: int = 8000, seed: int = 5) -> QualityModel:
    """Fit to at most ``most_samples`` labelled documents, chosen by a seeded hash of their id.

    ``labels`` holds ``doc_id`` and ``quality``, 0 or 1. Documents labelled both ways, other
    labels and null ids are left out. Only hashed n-grams reach the Spark driver.
    """
    chosen = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
        .agg(F.min("quality").alias("_label"), F.max("quality").alias("_most")).where("_label = _most")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(most_samples).select("doc_id", "_label")
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.zeros(1 << BITS, np.int32)
        for batch in batches:
            grams = [ngrams(text.as_py() or "", place).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(grams, pa.binary()), batch.column(1)], names=["grams", "label"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").selectExpr("text", "CAST(_label AS INT) AS label").mapInArrow(hashed, "grams binary, label int").collect()
    samples = sorted((bytes(row.grams), row.label) for row in rows)
    return fit([(np.frombuffer(grams, np.uint32), label) for grams, label in samples])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, 0 to 1, higher for better texts; null and empty texts score too."""
    schema = StructType([*(field for field in docs.schema if field.name != "score"), StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # three megabytes, whatever the input

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.zeros(1 << BITS, np.int32)
        for batch in batches:
            scores = [shared.value.score(ngrams(text.as_py() or "", place)) for text in batch.column("text")]
            kept = [name for name in batch.schema.names if name != "score"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(scores, pa.float64())], names=[*kept, "score"])

    return docs.mapInArrow(scored, schema)
