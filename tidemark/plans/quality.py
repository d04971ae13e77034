"""Validation of every raw table before the jobs run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.quality import validate_tables
from tidemark.schemas import RAW_TABLES
from tidemark.sources.tables import read_table


def validate_raw_tables_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {name: read_table(spark, tables_dir, name) for name in RAW_TABLES}
    return validate_tables(tables, RAW_TABLES)


def _profile_sql(name: str, first: str, columns: str, types_ok: bool) -> str:
    return f"""
SELECT '{name}' AS "table",
       (SELECT CAST(count(*) AS BIGINT) FROM {name}) AS "rows",
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {columns} FROM {name})) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM {name} WHERE {first} IS NULL) AS null_first,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT {first} FROM {name} WHERE {first} IS NOT NULL
          GROUP BY {first} HAVING count(*) > 1)) AS repeated_first,
       {str(types_ok).lower()} AS schema_ok"""


VALIDATE_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    _profile_sql(name, schema.fields[0].name, ", ".join(f.name for f in schema.fields), True)
    for name, schema in RAW_TABLES.items()
)
