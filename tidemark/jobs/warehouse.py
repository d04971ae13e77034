"""Warehouse overview from delimited text or JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.stock import amount_stats_by_position, current_amounts
from tidemark.schemas import STOCK_POSITIONS, STOCK_READINGS
from tidemark.sources.files import read_csv_typed, read_json_typed, require_paths, write_parquet


def load_warehouse_inputs(
    spark: SparkSession, positions_path: str, readings_path: str, fmt: str = "csv"
) -> tuple[DataFrame, DataFrame]:
    """Position register and readings with their fixed schemas.

    ``fmt='csv'``: headerless text separated by a comma and a space;
    ``fmt='json'``: JSON lines. A field that does not parse is null.
    """
    require_paths(spark, [positions_path, readings_path])
    if fmt == "csv":
        positions = read_csv_typed(spark, positions_path, STOCK_POSITIONS, sep=", ")
        readings = read_csv_typed(spark, readings_path, STOCK_READINGS, sep=", ")
    elif fmt == "json":
        positions = read_json_typed(spark, positions_path, STOCK_POSITIONS)
        readings = read_json_typed(spark, readings_path, STOCK_READINGS)
    else:
        raise ValueError(f"unknown input format {fmt!r}")
    return positions, readings


def warehouse_overview_job(
    spark: SparkSession,
    positions_path: str,
    readings_path: str,
    output_dir: str,
    fmt: str = "csv",
) -> DataFrame:
    """Publish ``current_amounts`` and ``amount_stats`` tables under ``output_dir``.

    Returns the current amounts (every position row with its latest reading or
    readings), sorted by position.
    """
    positions, readings = load_warehouse_inputs(spark, positions_path, readings_path, fmt)
    current_path = f"{output_dir}/current_amounts"
    stats_path = f"{output_dir}/amount_stats"
    write_parquet(current_amounts(positions, readings), current_path)
    write_parquet(amount_stats_by_position(positions, readings), stats_path)
    return spark.read.parquet(current_path).orderBy("position_id")
