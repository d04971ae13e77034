"""Retweet ranking from Avro files and conversion of the retweet tables to Avro."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cascades import ranked_messages, retweet_counts
from tidemark.schemas import RAW_TABLES
from tidemark.sources.files import (
    conform,
    path_exists,
    read_avro,
    read_csv_typed,
    require_paths,
    write_avro_whole,
    write_parquet,
)

RETWEET_TABLES = ("user_dir", "message_dir", "messages", "retweets")


def load_retweet_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """All four retweet tables from Avro, or an error and nothing.

    Every path is checked and every schema resolved before any job runs.
    """
    absent = [name for name in RETWEET_TABLES if name not in paths]
    if absent:
        raise FileNotFoundError(f"no input given for {absent}")
    require_paths(spark, [paths[name] for name in RETWEET_TABLES])
    return {name: conform(read_avro(spark, paths[name]), RAW_TABLES[name]) for name in RETWEET_TABLES}


def retweet_ranking_job(spark: SparkSession, paths: dict[str, str], output_path: str) -> DataFrame:
    """Publish two-wave counts with names and text, most retweeted first."""
    t = load_retweet_tables(spark, paths)
    counts = retweet_counts(t["messages"], t["retweets"])
    write_parquet(ranked_messages(counts, t["user_dir"], t["message_dir"]), output_path)
    return spark.read.parquet(output_path).orderBy(F.desc("total_number_retweets"))


def csv_to_avro_job(spark: SparkSession, sources: dict[str, str], target_dir: str) -> DataFrame:
    """Convert headerless comma CSV tables to Avro folders ``target_dir/<table>``.

    Every source must exist before anything is written. A table whose target
    already exists is left untouched and reported as 'exists'; the others are
    written and reported as 'written'. Returns ``(table, status)``.
    """
    require_paths(spark, list(sources.values()))
    statuses = []
    for name, source in sources.items():
        target = f"{target_dir}/{name}"
        if path_exists(spark, target):
            statuses.append((name, "exists"))
            continue
        written = write_avro_whole(read_csv_typed(spark, source, RAW_TABLES[name]), target)
        statuses.append((name, "written" if written else "exists"))
    return spark.createDataFrame(statuses, "table string, status string")
