"""Typed file sources and sinks: delimited text, plain text, JSON and Avro.

Each reader takes a fixed schema so no inference pass runs over the data, and
a field that does not parse becomes null (Spark's PERMISSIVE mode).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's built-in Avro file format. The short name "avro" needs the external
# spark-avro module on the classpath; the class itself ships with Spark SQL.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# CSV options that round-trip any string: quotes are escaped by doubling, no
# whitespace is trimmed on write, and values may span lines.
ROUND_TRIP_CSV = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
ROUND_TRIP_CSV_WRITE = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Stands in for a quoted empty field while parsing, so that "" (an empty
# string) and an unquoted empty field (null) stay apart.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    header: bool = False,
    multiline: bool | None = None,
) -> DataFrame:
    """Delimited text with a fixed schema, bound by position.

    ``sep`` may be several characters (", " for comma-and-space files, " " for
    space-separated files whose multi-word values are quoted). An unquoted
    empty field is null and a quoted empty field ``""`` is an empty string.
    Values may span lines where the schema has text columns; such a file is
    read by one task. Files of numbers alone are split among tasks.
    """
    if multiline is None:
        multiline = any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    options = dict(ROUND_TRIP_CSV)
    options["multiLine"] = "true" if multiline else "false"
    raw = (
        spark.read.options(**options)
        .option("sep", sep)
        .option("header", "true" if header else "false")
        .option("mode", "PERMISSIVE")
        .option("emptyValue", _EMPTY_MARK)
        .schema(schema)
        .csv(path)
    )
    return raw.select(
        [
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited text whose names come from a header and types from the data."""
    return (
        spark.read.options(**ROUND_TRIP_CSV)
        .option("header", "true")
        .option("inferSchema", "true")
        .option("sep", sep)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = False) -> None:
    """Write delimited text that ``read_csv_typed`` reads back exactly.

    Nulls become unquoted empty fields and empty strings ``""``.
    """
    (
        df.write.options(**ROUND_TRIP_CSV_WRITE)
        .option("sep", sep)
        .option("header", "true" if header else "false")
        .mode("errorifexists")
        .csv(path)
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in a single ``value`` column."""
    return spark.read.text(path)


def write_text_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one column as text lines, keeping the frame's row order."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").text(path)


def read_json_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines with a fixed schema; a value of the wrong type becomes null."""
    return spark.read.option("mode", "PERMISSIVE").schema(schema).json(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro files with their embedded schema."""
    return spark.read.format(AVRO).load(path)


def write_avro(df: DataFrame, path: str) -> None:
    """Write an unpartitioned Avro folder; fails if the folder exists."""
    df.write.format(AVRO).mode("errorifexists").save(path)


def write_avro_whole(df: DataFrame, path: str) -> bool:
    """Write an Avro folder that appears at ``path`` only once it is complete.

    A run that dies while writing leaves nothing at ``path``. Returns False if
    another writer put a folder there in the meantime.
    """
    spark = df.sparkSession
    parent, _, name = path.rstrip("/").rpartition("/")
    unfinished = f"{parent}/_unfinished/{name}-{uuid.uuid4().hex}"
    write_avro(df, unfinished)
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (unfinished, path))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return not fs.exists(target) and bool(fs.rename(source, target))


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet table folder; fails if the folder exists."""
    df.write.mode("errorifexists").parquet(path)


class MissingColumnsError(ValueError):
    """A required column is absent from an input."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns to ``schema`` by name ignoring case, then cast to its types.

    Raises when a required column is missing, so a bad input fails at
    analysis time instead of producing nulls.
    """
    by_lower = {name.lower(): name for name in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df.select(
        [F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


def require_paths(spark: SparkSession, paths: list[str]) -> None:
    """Fail before any work when an input path is missing."""
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")


def committed_attempts(
    spark: SparkSession, path: str, key: str, only: str | None = None, after: int | None = None
) -> dict[str, str]:
    """For a folder laid out as ``path/<key>=<value>/attempt=<id>``, the first
    committed attempt (one holding Spark's ``_SUCCESS`` marker) of each value.

    A failed write leaves only Spark's hidden ``_temporary`` folder behind, so
    uncommitted attempts hold no visible data and are simply passed over.
    With ``only``, just that value is looked up; with ``after``, just the
    numbers above it.
    """
    chosen: dict[str, str] = {}
    prefix = f"{key}="
    names = [f"{prefix}{only}"] if only is not None else list_subfolders(spark, path)
    for name in names:
        if not name.startswith(prefix) or (after is not None and int(name[len(prefix):]) <= after):
            continue
        for attempt in list_subfolders(spark, f"{path}/{name}"):
            folder = f"{path}/{name}/{attempt}"
            if attempt.startswith("attempt=") and path_exists(spark, f"{folder}/_SUCCESS"):
                chosen.setdefault(name[len(prefix):], folder)
                break
    return chosen
