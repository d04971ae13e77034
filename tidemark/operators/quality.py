"""Checks of raw tables against their documented schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.files import MissingColumnsError


def table_profile(name: str, df: DataFrame, schema: T.StructType) -> DataFrame:
    """One row: row count, distinct rows, null and repeated first-column values, schema check.

    One scan: rows are counted per distinct row, those counts regrouped by
    the first column, and a final global aggregate reads both figures off
    the (much smaller) regrouped table.
    """
    required = [f.name for f in schema.fields]
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{name}: missing required columns {missing}")
    schema_ok = [(f.name, f.dataType) for f in df.schema.fields] == [
        (f.name, f.dataType) for f in schema.fields
    ]
    first = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(first).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_rows"))), F.lit(0))
        .cast("bigint")
        .alias("null_first"),
        F.count(F.when(F.col(first).isNotNull() & (F.col("_rows") > 1), F.lit(1)))
        .cast("bigint")
        .alias("repeated_first"),
    ).select(
        F.lit(name).alias("table"), "rows", "distinct_rows", "null_first", "repeated_first",
        F.lit(schema_ok).alias("schema_ok"),
    )


def validate_tables(tables: dict[str, DataFrame], schemas: dict[str, T.StructType]) -> DataFrame:
    """Profiles of all tables, one row each; fails when a table is missing."""
    absent = [name for name in schemas if name not in tables]
    if absent:
        raise MissingColumnsError(f"missing tables: {absent}")
    profiles = [table_profile(name, tables[name], schemas[name]) for name in schemas]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out
