"""Streaming queries run over the raw tables: each streams one table from
``tables_dir`` through its job until everything available is processed, in a
fresh output folder under the session's scratch root, and returns the result
table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import cascades, spend, stock
from tidemark.schemas import ORDER_LINES, RETWEETS, STOCK_READINGS
from tidemark.session import fresh_folder
from tidemark.sources.tables import read_table
from tidemark.streaming import jobs as J
from tidemark.streaming.io import run, stream_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "stock_readings", STOCK_READINGS)


def stream_current_amounts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-current-amounts")
    run(J.start_current_amounts(_readings(spark, tables_dir), out))
    return J.read_current_amounts(spark, out)


STREAM_CURRENT_AMOUNTS_SQL = stock.CURRENT_STOCK_UPSERT_SQL


def stream_amount_stats_by_product_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-amount-stats")
    positions = read_table(spark, tables_dir, "stock_positions")
    run(J.start_amount_stats_by_product(_readings(spark, tables_dir), positions, out))
    return J.read_amount_stats_by_product(spark, out)


STREAM_AMOUNT_STATS_BY_PRODUCT_SQL = stock.AMOUNT_STATS_BY_PRODUCT_SQL


def stream_first_wave_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-first-wave")
    retweets = stream_table(spark, tables_dir, "retweets", RETWEETS)
    run(J.start_first_wave_counts(retweets, read_table(spark, tables_dir, "messages"), out))
    return J.read_first_wave_counts(spark, out)


STREAM_FIRST_WAVE_COUNTS_SQL = """
SELECT m.user_id, m.message_id, CAST(count(*) AS BIGINT) AS first_wave_retweets
FROM messages m JOIN retweets r ON m.user_id = r.user_id AND m.message_id = r.message_id
GROUP BY m.user_id, m.message_id
"""


def stream_retweet_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-retweet-counts")
    retweets = stream_table(spark, tables_dir, "retweets", RETWEETS)
    run(J.start_retweet_counts(retweets, read_table(spark, tables_dir, "messages"), out))
    return J.read_retweet_counts(spark, out)


STREAM_RETWEET_COUNTS_SQL = cascades.RETWEET_COUNTS_SQL


def stream_customer_spend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-customer-spend")
    run(J.start_customer_spend(stream_table(spark, tables_dir, "order_lines", ORDER_LINES), out))
    return J.read_customer_spend(spark, out)


STREAM_CUSTOMER_SPEND_SQL = spend.CUSTOMER_SPEND_FROM_LINES_SQL


def stream_dedup_readings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-dedup")
    run(J.start_dedup_readings(_readings(spark, tables_dir), out))
    return J.read_dedup_readings(spark, out)


STREAM_DEDUP_READINGS_SQL = stock.DEDUP_READINGS_SQL


def stream_hourly_reading_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-hourly")
    run(J.start_hourly_reading_stats(_readings(spark, tables_dir), out))
    return J.read_hourly_reading_stats(spark, out)


STREAM_HOURLY_READING_STATS_SQL = """
SELECT make_timestamp(h * 3600 * 1000000) AS window_start,
       make_timestamp((h + 1) * 3600 * 1000000) AS window_end,
       CAST(count(*) AS BIGINT) AS readings, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM (SELECT CAST(floor(event_time / 3600) AS BIGINT) AS h, amount FROM stock_readings
      WHERE event_time IS NOT NULL)
GROUP BY h
"""


def stream_orphan_readings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-orphans")
    positions = read_table(spark, tables_dir, "stock_positions")
    run(J.start_orphan_routing(_readings(spark, tables_dir), positions, out))
    return J.read_orphan_readings(spark, out)


STREAM_ORPHAN_READINGS_SQL = stock.ORPHAN_READINGS_SQL


def stream_cascade_reach_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-cascade-reach")
    retweets = stream_table(spark, tables_dir, "retweets", RETWEETS)
    run(J.start_cascade_reach(retweets, read_table(spark, tables_dir, "messages"), out))
    return J.read_cascade_reach(spark, out)


STREAM_CASCADE_REACH_SQL = f"SELECT user_id, message_id, reached FROM ({cascades.CASCADE_REACH_SQL})"


def stream_silent_positions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_folder(spark, "stream-silent-positions")
    run(J.start_silent_positions(_readings(spark, tables_dir), out))
    return J.read_silent_positions(spark, out)


STREAM_SILENT_POSITIONS_SQL = """
WITH r AS (SELECT DISTINCT position_id, event_time AS t FROM stock_readings
           WHERE position_id IS NOT NULL AND event_time IS NOT NULL),
n AS (SELECT position_id, t, lead(t) OVER (PARTITION BY position_id ORDER BY t) AS next FROM r)
SELECT position_id, t AS silent_since, next AS resumed_at FROM n
WHERE coalesce(next, (SELECT max(event_time) FROM stock_readings WHERE position_id IS NOT NULL)) > t + 604800
"""
