"""Stream sources, per-batch table sinks and how to read them back."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.files import committed_attempts, path_exists
from tidemark.sources.tables import table_path

BATCH_COLUMN = "batch_id"
_BATCH_IN_PATH = BATCH_COLUMN + r"=(\d+)/"
# Folder of compacted change-log snapshots (hidden from partition discovery).
_SNAPSHOTS = "_snapshots"


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` as a file stream.

    A table stored as a folder is streamed file by file; a table stored as a
    single Parquet file is picked out of ``tables_dir`` by name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def batch_writer(
    path: str,
    schema: T.StructType | None = None,
    keys: list[str] | None = None,
    compact_every: int | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing batch ``n`` under ``path/batch_id=n``.

    Each attempt writes its own ``attempt=<id>`` folder. A batch replayed after
    a failure is skipped when an earlier attempt already committed, and
    readers take one committed attempt per batch, so every batch lands exactly
    once and nothing is ever deleted.

    For change logs (update-mode results keyed by ``keys``), ``compact_every``
    stores a snapshot of the current table after every that many batches, so
    reading the current table never scans more than one snapshot and the
    batches after it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if str(batch_id) not in committed_attempts(spark, path, BATCH_COLUMN, only=str(batch_id)):
            batch.write.mode("errorifexists").parquet(
                f"{path}/{BATCH_COLUMN}={batch_id}/attempt={uuid.uuid4().hex}"
            )
        if compact_every and schema is not None and keys and (batch_id + 1) % compact_every == 0:
            compact(spark, path, schema, keys, batch_id)

    return write


def publish_after(
    changes: Callable[[DataFrame, int], None],
    derive: Callable[[int], DataFrame],
    results: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores a batch's changed rows with ``changes``, then
    writes the results that ``derive(batch_id)`` works out from everything stored so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changes(batch, batch_id)
        results(derive(batch_id), batch_id)

    return write


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], upto: int) -> None:
    """Store the current table as of batch ``upto`` as a snapshot (once)."""
    snapshots = f"{path}/{_SNAPSHOTS}"
    if str(upto) in committed_attempts(spark, snapshots, "upto", only=str(upto)):
        return
    current = read_latest(spark, path, schema, keys, upto=upto)
    current.withColumn(BATCH_COLUMN, F.lit(upto).cast("bigint")).write.mode("errorifexists").parquet(
        f"{snapshots}/upto={upto}/attempt={uuid.uuid4().hex}"
    )


def start(
    frame: DataFrame,
    checkpoint: str,
    output_mode: str,
    sink: str | Callable[[DataFrame, int], None],
    once: bool = True,
) -> StreamingQuery:
    """Start a query writing to a Parquet folder (append) or a ``foreachBatch`` function.

    With ``once`` the query processes what is available now and stops.
    """
    writer = frame.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if once else writer
    if callable(sink):
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(sink)


def run(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``once``; a failed query raises here."""
    for q in queries:
        q.awaitTermination()


def read_batches(
    spark: SparkSession, path: str, schema: T.StructType, after: int = -1, upto: int | None = None
) -> DataFrame:
    """Rows written by ``batch_writer`` with batch ids in ``(after, upto]``, one committed
    attempt per batch, with the batch id."""
    with_batch = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    folders = [
        folder
        for batch, folder in committed_attempts(spark, path, BATCH_COLUMN, after=after).items()
        if upto is None or int(batch) <= upto
    ]
    if not folders:
        return spark.createDataFrame([], with_batch)
    return (
        spark.read.schema(schema)
        .parquet(*folders)
        .withColumn(
            BATCH_COLUMN,
            F.regexp_extract(F.col("_metadata.file_path"), _BATCH_IN_PATH, 1).cast("bigint"),
        )
    )


def read_latest(
    spark: SparkSession, path: str, schema: T.StructType, keys: list[str], upto: int | None = None
) -> DataFrame:
    """The current table of an update-mode change log: each key's row from its latest batch.

    Starts from the newest snapshot at or before ``upto`` (if any) and adds the
    batches written after it.
    """
    with_batch = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    snapshots = {
        int(k): v
        for k, v in committed_attempts(spark, f"{path}/{_SNAPSHOTS}", "upto").items()
        if upto is None or int(k) <= upto
    }
    log = read_batches(spark, path, schema, after=max(snapshots, default=-1), upto=upto)
    if snapshots:
        log = spark.read.schema(with_batch).parquet(snapshots[max(snapshots)]).unionByName(log)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
    return (
        log.groupBy(*keys)
        .agg(latest.alias("_v"))
        .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
    )


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything an append-mode query delivered (batch folders or a file sink)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
