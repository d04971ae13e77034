"""Loading the raw tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (``<name>.parquet``) inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables at once; a missing one fails before any job runs."""
    return [read_table(spark, tables_dir, name) for name in names]
