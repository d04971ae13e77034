"""Customer spend queries over ``customer_orders`` (typed) and ``order_lines`` (raw text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import spend as P
from tidemark.operators.baskets import items_bought_together
from tidemark.session import fresh_folder
from tidemark.sources.files import write_parquet
from tidemark.sources.tables import read_table


def customer_spend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.customer_spend(read_table(spark, tables_dir, "customer_orders"))


CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(sum(order_price) AS DECIMAL(28,2)) AS total_spent
FROM customer_orders GROUP BY customer_id ORDER BY customer_id NULLS FIRST
"""

# Usable raw order lines as typed rows (DuckDB), mirroring the parser's rules.
_PARSED_LINES_CTE = r"""
f AS (SELECT value, string_split(value, ',') AS parts FROM order_lines),
g AS (SELECT value, parts, trim(parts[1]) AS f1, trim(parts[2]) AS f2, trim(parts[3]) AS f3 FROM f),
p AS (
  SELECT value,
    CASE WHEN trim(value) = '' THEN 'empty'
         WHEN len(parts) < 3 THEN 'too_few_fields'
         WHEN NOT regexp_full_match(f1, '-?[0-9]+') OR TRY_CAST(f1 AS BIGINT) IS NULL THEN 'bad_customer'
         WHEN NOT regexp_full_match(f3, '-?[0-9]+(\.[0-9]+)?')
              OR TRY_CAST(round(TRY_CAST(f3 AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) IS NULL THEN 'bad_price'
    END AS reason,
    f1, f2, f3 FROM g)
"""


def parse_order_lines_from_tables(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Parsed order lines; unusable ones also go to a quarantine table of their own."""
    parsed = P.parse_order_lines(read_table(spark, tables_dir, "order_lines"))
    rejected = parsed.where("reason IS NOT NULL").select("value", "reason")
    write_parquet(rejected, quarantine_dir or fresh_folder(spark, "quarantine-order-lines"))
    return parsed


PARSE_ORDER_LINES_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT value,
  CASE WHEN reason IS NULL THEN CAST(f1 AS BIGINT) END AS customer_id,
  CASE WHEN reason IS NULL AND regexp_full_match(f2, '-?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS item_id,
  CASE WHEN reason IS NULL THEN CAST(round(CAST(f3 AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END AS price,
  reason
FROM p
"""


def customer_spend_from_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.customer_spend_from_lines(read_table(spark, tables_dir, "order_lines"))


CUSTOMER_SPEND_FROM_LINES_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT CAST(f1 AS BIGINT) AS customer_id,
       CAST(sum(CAST(round(CAST(f3 AS DECIMAL(38,18)), 2) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_spent
FROM p WHERE reason IS NULL GROUP BY 1 ORDER BY 1
"""


def customer_spend_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.customer_spend_stats(read_table(spark, tables_dir, "customer_orders"))


CUSTOMER_SPEND_STATS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE order_price < 0) AS BIGINT) AS refunds,
       CAST(sum(order_price) AS DECIMAL(28,2)) AS total_spent,
       CAST(sum(order_price) AS DOUBLE) / count(order_price) AS avg_price,
       max(order_price) AS max_price
FROM customer_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def top_spenders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.top_spenders(read_table(spark, tables_dir, "customer_orders"), k=10)


TOP_SPENDERS_SQL = """
SELECT customer_id, CAST(sum(order_price) AS DECIMAL(28,2)) AS total_spent
FROM customer_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING sum(order_price) IS NOT NULL
ORDER BY total_spent DESC, customer_id LIMIT 10
"""


def customer_spend_segments_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.customer_spend_segments(read_table(spark, tables_dir, "customer_orders"))


def items_bought_together_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_bought_together(read_table(spark, tables_dir, "customer_orders"))
