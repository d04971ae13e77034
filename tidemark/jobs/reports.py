"""Jobs that publish one sentence per result row as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.graph import least_connected, node_degrees
from tidemark.operators.people import avg_friends_by_age
from tidemark.operators.spend import customer_spend, parse_order_lines, spend_report_lines
from tidemark.schemas import CUSTOMER_ORDERS, NODE_NAMES, PEOPLE
from tidemark.sources.files import (
    conform,
    read_csv_inferred,
    read_csv_typed,
    read_text_lines,
    require_paths,
    write_parquet,
    write_text_lines,
)

LINES_TEMPLATE = "Customer {customer_id} spent {total} dollars"
DATASET_TEMPLATE = "Customer of ID {customer_id} has spent {total} dollars"


def customer_spend_lines_job(spark: SparkSession, lines_path: str, output_dir: str) -> DataFrame:
    """Parse raw order lines, total per customer and publish sentences in id order.

    Unusable lines go to ``output_dir/unusable`` with their reason; the report
    goes to ``output_dir/report`` as text. Returns ``(customer_id, line)``.
    """
    require_paths(spark, [lines_path])
    parsed = parse_order_lines(read_text_lines(spark, lines_path))
    unusable = parsed.where(F.col("reason").isNotNull()).select("value", "reason")
    write_parquet(unusable, f"{output_dir}/unusable")
    usable = parsed.where(F.col("reason").isNull()).select(
        "customer_id", F.col("price").alias("order_price")
    )
    report = spend_report_lines(customer_spend(usable), LINES_TEMPLATE)
    return _publish(spark, report.select("customer_id", "line"), output_dir, "customer_id")


def customer_spend_dataset_job(spark: SparkSession, orders_path: str, output_dir: str) -> DataFrame:
    """Typed orders from headerless CSV, total per customer, sentences in id order.

    Returns ``(customer_id, total_spent, line)``.
    """
    require_paths(spark, [orders_path])
    orders = read_csv_typed(spark, orders_path, CUSTOMER_ORDERS)
    report = spend_report_lines(customer_spend(orders), DATASET_TEMPLATE)
    return _publish(spark, report, output_dir, "customer_id")


def friends_by_age_job(spark: SparkSession, people_path: str) -> DataFrame:
    """Mean friends per age from CSV with a header and inferred types.

    Column names are matched to id, name, age, friends ignoring case; a
    missing one fails the job.
    """
    require_paths(spark, [people_path])
    people = conform(read_csv_inferred(spark, people_path), PEOPLE)
    return avg_friends_by_age(people)


def least_connected_job(
    spark: SparkSession, names_path: str, adjacency_path: str, output_dir: str, k: int = 10
) -> DataFrame:
    """The ``k`` least connected nodes with names, as sentences.

    Names are space-separated text with quoted multi-word names; adjacency is
    plain text. Returns ``(id, name, connections, line)`` by connections, id.
    """
    require_paths(spark, [names_path, adjacency_path])
    names = read_csv_typed(spark, names_path, NODE_NAMES, sep=" ")
    degrees = node_degrees(read_text_lines(spark, adjacency_path))
    chosen = least_connected(degrees, names, k)
    line = F.concat(
        F.coalesce(F.col("name"), F.lit("null")),
        F.lit(f" is in bottom {k} popular superheroes with "),
        F.col("connections").cast("string"),
        F.lit(" co-appearances."),
    )
    report = chosen.select("id", "name", "connections", line.alias("line")).orderBy(
        "connections", "id", "name"
    )
    return _publish(spark, report, output_dir, "connections", "id", "name")


def _publish(spark: SparkSession, report: DataFrame, output_dir: str, *order: str) -> DataFrame:
    """Write the rows as a table and their ``line`` column as ordered text."""
    table_path = f"{output_dir}/rows"
    write_parquet(report, table_path)
    stored = spark.read.parquet(table_path)
    write_text_lines(stored.orderBy(*[F.asc_nulls_first(c) for c in order]), f"{output_dir}/report")
    return stored.orderBy(*[F.asc_nulls_first(c) for c in order])
