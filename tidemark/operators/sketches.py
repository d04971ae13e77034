"""Bounded-memory summaries: distinct counts and heavy hitters.

Both are mergeable: each task builds a small summary of its own rows and the
summaries are combined, so memory per task stays bounded however large a
group is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def approx_distinct(
    df: DataFrame, key: str, value: str, lg_k: int = 12, name: str = "approx_distinct"
) -> DataFrame:
    """Approximate distinct non-null ``value`` count per non-null ``key``.

    HyperLogLog sketches (``2 ** lg_k`` buckets, about 1.6% relative error at
    the default, exact-in-practice below a few hundred values) are built per
    task and merged; repeated rows never raise the estimate.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias(name))
    )


def _misra_gries(column: str, capacity: int):
    """Per-partition Misra-Gries summary with at most ``capacity`` counters.

    Each Arrow batch is counted exactly and merged into the running summary;
    when more than ``capacity`` counters remain, the (capacity+1)-th largest
    count is subtracted from all and non-positive counters are dropped. Every
    count is an underestimate by at most rows / (capacity + 1). The partition's
    row count is emitted as a row with a null key.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            keys = batch[column].dropna()
            rows += len(keys)
            counters = counters.add(keys.value_counts(), fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame(
            {"key": counters.index.astype("int64"), "est": counters.values.astype("int64")}
        )
        total = pd.DataFrame({"key": pd.array([None], dtype="Int64"), "est": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return summarise


def heavy_hitters(
    df: DataFrame,
    column: str,
    include_share: float = 0.01,
    exclude_share: float = 0.005,
    capacity: int = 1000,
) -> DataFrame:
    """Values of ``column`` (bigint) holding at least ``include_share`` of the non-null rows.

    Returns ``(column, est_rows)``. No value below ``exclude_share`` appears,
    and ``est_rows`` undercounts by at most N / (capacity + 1). Each task keeps
    at most ``capacity`` counters; the merged candidate set has at most
    ``capacity`` rows per task before it is filtered.
    """
    err = 1.0 / (capacity + 1)
    if include_share - err < exclude_share:
        raise ValueError("capacity too small for the requested shares")
    threshold = (include_share - err + exclude_share) / 2
    # A null in a batch would turn its ids into floats, which merge large neighbouring ids.
    values = df.select(F.col(column).cast("bigint").alias(column)).where(F.col(column).isNotNull())
    summaries = values.mapInPandas(
        _misra_gries(column, capacity), "key bigint, est bigint"
    )
    merged = cut_lineage(summaries.groupBy("key").agg(F.sum("est").alias("est")), "heavy-hitters")
    # Total row count as a scalar subquery: evaluated once, no join.
    total = merged.where(F.col("key").isNull()).select(F.sum("est")).scalar()
    return (
        merged.where(F.col("key").isNotNull() & (F.col("est") >= F.lit(threshold) * total))
        .select(F.col("key").alias(column), F.col("est").alias("est_rows"))
    )
