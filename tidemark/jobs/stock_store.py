"""A current-stock table kept up to date by merging batches of readings.

The store is a folder of snapshots, one per merged batch, written to
``batch=<number>.<label>/attempt=<id>``, numbered in the order of merging; each
is the whole current table after that batch (one row per position, so its size follows the number of positions, not
readings). A snapshot counts only once Spark's commit marker ``_SUCCESS`` is in
it, so a run stopped mid-write resumes from the last complete snapshot and
nothing is ever deleted. Merging keeps,
per position, the reading with the greatest event_time and then the greatest
amount, which makes every merge idempotent and order-independent.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import utc_month
from tidemark.operators.stock import merge_current
from tidemark.schemas import STOCK_READINGS
from tidemark.sources.files import committed_attempts, write_parquet

_KEY = "batch"
CURRENT_COLUMNS = ["position_id", "amount", "event_time"]


def _snapshots(spark: SparkSession, store_dir: str) -> dict[str, str]:
    return committed_attempts(spark, store_dir, _KEY)


def completed_batches(spark: SparkSession, store_dir: str) -> list[str]:
    """Labels of the batches whose snapshot finished writing, in merge order."""
    return [key.partition(".")[2] for key in sorted(_snapshots(spark, store_dir))]


def current_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The complete snapshot written last, or an empty table."""
    snapshots = _snapshots(spark, store_dir)
    if not snapshots:
        return spark.createDataFrame([], STOCK_READINGS)
    return spark.read.parquet(snapshots[max(snapshots)]).select(*CURRENT_COLUMNS)


def apply_batch(spark: SparkSession, store_dir: str, label: str, batch: DataFrame) -> DataFrame:
    """Merge one batch into the store as snapshot ``label``; returns the new table.

    Labels may come in any order and repeat. Merging a batch again writes an
    identical table.
    """
    last = max(_snapshots(spark, store_dir), default="0").partition(".")[0]
    merged = merge_current(current_table(spark, store_dir), batch)
    target = f"{store_dir}/{_KEY}={int(last) + 1:010d}.{label}/attempt={uuid.uuid4().hex}"
    write_parquet(merged.select(*CURRENT_COLUMNS), target)
    return spark.read.parquet(target).select(*CURRENT_COLUMNS)


def upsert_monthly(
    spark: SparkSession, readings: DataFrame, store_dir: str, run: str | None = None
) -> DataFrame:
    """Merge readings into the store one UTC calendar month at a time.

    Every month of the input is merged, also one that the store has seen or one
    before it. Give a stopped run's name as ``run`` to resume it: the months
    that it has merged are skipped. Only the list of months reaches the driver.
    """
    run = run or uuid.uuid4().hex
    usable = readings.where(F.col("position_id").isNotNull() & F.col("event_time").isNotNull())
    month = utc_month(F.col("event_time"))
    months = [row[0] for row in usable.select(month.alias("m")).distinct().orderBy("m").collect()]
    done = set(completed_batches(spark, store_dir))
    for first in months:
        label = f"{run}.{first:%Y-%m}"
        if label in done:
            continue
        start = datetime(first.year, first.month, 1, tzinfo=timezone.utc)
        end = (start + timedelta(days=31)).replace(day=1)
        # Plain bounds on the stored column, so that the scan can skip other months.
        in_month = (F.col("event_time") >= int(start.timestamp())) & (F.col("event_time") < int(end.timestamp()))
        apply_batch(spark, store_dir, label, usable.where(in_month))
    return current_table(spark, store_dir)
