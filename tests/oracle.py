"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "stock_positions", "stock_readings", "user_dir", "messages", "message_dir", "retweets",
    "customer_orders", "order_lines", "people", "node_names", "adjacency",
]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01"))) if value == value else "nan"
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_matches_sql(df, sql: str, tables_dir: str, ordered_by: list[str] | None = None) -> int:
    """The Spark frame and the SQL give the same columns and the same bag of rows.

    With ``ordered_by``, the Spark rows must also be sorted by those columns.
    Returns the row count.
    """
    cols, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    diff_missing = bag(expected) - bag(got)
    diff_extra = bag(got) - bag(expected)
    assert not diff_missing and not diff_extra, (
        f"missing {list(diff_missing.items())[:5]} extra {list(diff_extra.items())[:5]}"
    )
    if ordered_by:
        idx = [df.columns.index(c) for c in ordered_by]
        keys = [tuple(r[i] for i in idx) for r in got]

        def sortable(key):
            return tuple((v is not None, v) for v in key)

        assert [sortable(k) for k in keys] == sorted(sortable(k) for k in keys)
    return len(got)
