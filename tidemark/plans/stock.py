"""Warehouse stock queries over the ``stock_positions`` and ``stock_readings`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.stock_store import upsert_monthly
from tidemark.operators import stock as S
from tidemark.operators import stock_history as H
from tidemark.operators.reports import first_rows
from tidemark.session import fresh_folder
from tidemark.sources.files import write_parquet
from tidemark.sources.tables import read_table, read_tables

# Cut-off for the staleness report: 2025-07-01 00:00:00 UTC.
STALE_CUTOFF = 1_751_328_000
# Instant of the as-of report: 2025-04-01 00:00:00 UTC.
AS_OF_INSTANT = 1_743_465_600


def _both(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    positions, readings = read_tables(spark, tables_dir, "stock_positions", "stock_readings")
    return positions, readings


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_readings")


def latest_event_times_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_event_times(*_both(spark, tables_dir))


LATEST_EVENT_TIMES_SQL = """
SELECT p.position_id, p.warehouse, p.product, l.latest_event_time
FROM stock_positions p
JOIN (SELECT position_id, max(event_time) AS latest_event_time FROM stock_readings
      WHERE position_id IS NOT NULL GROUP BY position_id) l ON l.position_id = p.position_id
ORDER BY p.position_id
"""


def current_amounts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.current_amounts(*_both(spark, tables_dir))


CURRENT_AMOUNTS_SQL = """
WITH m AS (SELECT position_id, max(event_time) AS t FROM stock_readings
           WHERE position_id IS NOT NULL GROUP BY position_id)
SELECT p.position_id, p.warehouse, p.product, r.amount
FROM stock_positions p
JOIN stock_readings r ON r.position_id = p.position_id
JOIN m ON m.position_id = r.position_id AND r.event_time IS NOT DISTINCT FROM m.t
ORDER BY p.position_id
"""


def amount_stats_by_position_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.amount_stats_by_position(*_both(spark, tables_dir))


AMOUNT_STATS_BY_POSITION_SQL = """
SELECT p.warehouse, p.product, max(r.amount) AS max_amount, min(r.amount) AS min_amount,
       CAST(sum(r.amount) AS DOUBLE) / count(r.amount) AS avg_amount
FROM stock_positions p JOIN stock_readings r ON r.position_id = p.position_id
GROUP BY p.position_id, p.warehouse, p.product
ORDER BY p.warehouse, p.product
"""


def amount_stats_by_product_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.amount_stats_by_product(*_both(spark, tables_dir))


AMOUNT_STATS_BY_PRODUCT_SQL = """
SELECT p.warehouse, p.product, max(r.amount) AS max_amount, min(r.amount) AS min_amount,
       CAST(sum(r.amount) AS DOUBLE) / count(r.amount) AS avg_amount
FROM stock_positions p JOIN stock_readings r ON r.position_id = p.position_id
GROUP BY p.warehouse, p.product
ORDER BY p.warehouse, p.product
"""


def amount_stats_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.amount_stats_rollup(*_both(spark, tables_dir))


AMOUNT_STATS_ROLLUP_SQL = """
SELECT CASE grouping(p.warehouse, p.product)
         WHEN 0 THEN 'product' WHEN 1 THEN 'warehouse' ELSE 'all' END AS level,
       p.warehouse, p.product, CAST(count(*) AS BIGINT) AS readings,
       max(r.amount) AS max_amount, min(r.amount) AS min_amount,
       CAST(sum(r.amount) AS DOUBLE) / count(r.amount) AS avg_amount
FROM stock_positions p JOIN stock_readings r ON r.position_id = p.position_id
GROUP BY ROLLUP (p.warehouse, p.product)
"""


def approx_amount_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_amount_quantiles(*_both(spark, tables_dir))


def position_register_latest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.position_register_latest(read_table(spark, tables_dir, "stock_positions"))


POSITION_REGISTER_LATEST_SQL = """
SELECT position_id, warehouse, product, event_time, registrations FROM (
  SELECT position_id, warehouse, product, event_time,
         CAST(count(*) OVER (PARTITION BY position_id) AS BIGINT) AS registrations,
         row_number() OVER (PARTITION BY position_id
                            ORDER BY event_time DESC NULLS LAST, warehouse ASC NULLS FIRST,
                                     product ASC NULLS FIRST) AS rn
  FROM stock_positions WHERE position_id IS NOT NULL) WHERE rn = 1
"""


def out_of_stock_positions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.out_of_stock_positions(*_both(spark, tables_dir))


OUT_OF_STOCK_POSITIONS_SQL = """
WITH m AS (SELECT position_id, max(event_time) AS t FROM stock_readings
           WHERE position_id IS NOT NULL GROUP BY position_id),
cur AS (SELECT r.position_id, m.t, r.amount FROM stock_readings r
        JOIN m ON m.position_id = r.position_id AND r.event_time IS NOT DISTINCT FROM m.t)
SELECT position_id, max(t) AS since FROM cur
WHERE position_id IN (SELECT position_id FROM stock_positions)
GROUP BY position_id
HAVING bool_and(amount IS NOT NULL AND amount = 0)
"""


def warehouse_stock_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.warehouse_stock_totals(*_both(spark, tables_dir))


WAREHOUSE_STOCK_TOTALS_SQL = """
WITH reg AS (
  SELECT position_id, upper(trim(warehouse)) AS warehouse FROM (
    SELECT position_id, warehouse,
           row_number() OVER (PARTITION BY position_id ORDER BY event_time DESC NULLS LAST,
                              warehouse ASC NULLS FIRST, product ASC NULLS FIRST) AS rn
    FROM stock_positions WHERE position_id IS NOT NULL) WHERE rn = 1),
m AS (SELECT position_id, max(event_time) AS t FROM stock_readings
      WHERE position_id IS NOT NULL GROUP BY position_id),
cur AS (SELECT r.position_id, max(r.amount) AS amount FROM stock_readings r
        JOIN m ON m.position_id = r.position_id AND r.event_time IS NOT DISTINCT FROM m.t
        GROUP BY r.position_id)
SELECT reg.warehouse, CAST(count(*) AS BIGINT) AS positions,
       CAST(sum(cur.amount) AS DECIMAL(28,2)) AS total_amount
FROM reg JOIN cur ON cur.position_id = reg.position_id
WHERE cur.amount IS NOT NULL
GROUP BY reg.warehouse
"""


def reading_outliers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.reading_outliers(_readings(spark, tables_dir))


READING_OUTLIERS_SQL = """
WITH s AS (SELECT position_id, avg(CAST(amount AS DOUBLE)) AS mean,
                  stddev_pop(CAST(amount AS DOUBLE)) AS sd
           FROM stock_readings WHERE position_id IS NOT NULL AND amount IS NOT NULL
           GROUP BY position_id)
SELECT r.position_id, r.event_time, r.amount, (CAST(r.amount AS DOUBLE) - s.mean) / s.sd AS z
FROM stock_readings r JOIN s ON s.position_id = r.position_id
WHERE r.amount IS NOT NULL AND s.sd > 0 AND abs(CAST(r.amount AS DOUBLE) - s.mean) > 3 * s.sd
"""


def stock_as_of_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stock_as_of(_readings(spark, tables_dir), AS_OF_INSTANT)


STOCK_AS_OF_SQL = f"""
WITH r AS (SELECT * FROM stock_readings
           WHERE position_id IS NOT NULL AND event_time IS NOT NULL AND event_time <= {AS_OF_INSTANT}),
m AS (SELECT position_id, max(event_time) AS t FROM r GROUP BY position_id)
SELECT r.position_id, r.amount, r.event_time AS as_of_time
FROM r JOIN m ON m.position_id = r.position_id AND r.event_time = m.t
"""


def stock_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stock_changes(_readings(spark, tables_dir))


STOCK_CHANGES_SQL = """
SELECT position_id, event_time, amount, previous_amount,
       CAST(amount - previous_amount AS DECIMAL(19,2)) AS change
FROM (SELECT position_id, event_time, amount,
             lag(amount) OVER (PARTITION BY position_id
                               ORDER BY event_time, amount ASC NULLS FIRST) AS previous_amount
      FROM stock_readings WHERE position_id IS NOT NULL AND event_time IS NOT NULL)
"""


def daily_stock_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.daily_stock_summary(_readings(spark, tables_dir))


DAILY_STOCK_SUMMARY_SQL = """
WITH r AS (SELECT position_id, event_time, amount,
                  DATE '1970-01-01' + CAST(floor(event_time / 86400) AS INTEGER) AS day
           FROM stock_readings WHERE position_id IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT position_id, day, max(event_time) AS t FROM r WHERE amount IS NOT NULL
      GROUP BY position_id, day),
close AS (SELECT r.position_id, r.day, max(r.amount) AS closing_amount FROM r
          JOIN c ON c.position_id = r.position_id AND c.day = r.day AND r.event_time = c.t
          WHERE r.amount IS NOT NULL GROUP BY r.position_id, r.day)
SELECT r.position_id, r.day, CAST(count(*) AS BIGINT) AS readings, min(r.amount) AS min_amount,
       max(r.amount) AS max_amount, any_value(close.closing_amount) AS closing_amount
FROM r LEFT JOIN close ON close.position_id = r.position_id AND close.day = r.day
GROUP BY r.position_id, r.day
"""


def stale_positions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stale_positions(*_both(spark, tables_dir), cutoff=STALE_CUTOFF)


STALE_POSITIONS_SQL = f"""
SELECT p.position_id,
       (SELECT max(event_time) FROM stock_readings r
        WHERE r.position_id = p.position_id AND r.event_time < {STALE_CUTOFF}) AS last_event_time
FROM (SELECT DISTINCT position_id FROM stock_positions WHERE position_id IS NOT NULL) p
WHERE NOT EXISTS (SELECT 1 FROM stock_readings r WHERE r.position_id = p.position_id
                  AND r.event_time >= {STALE_CUTOFF - 7 * 86400} AND r.event_time < {STALE_CUTOFF})
"""


def orphan_readings_from_tables(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """The quarantined rows, read back from the table of their own that they are written to."""
    target = quarantine_dir or fresh_folder(spark, "quarantine-orphan-readings")
    write_parquet(S.orphan_readings(*_both(spark, tables_dir)), target)
    return spark.read.parquet(target)


ORPHAN_READINGS_SQL = """
SELECT position_id, amount, event_time,
       CASE WHEN position_id IS NULL THEN 'null_position' ELSE 'unregistered' END AS reason
FROM stock_readings r
WHERE position_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM stock_positions p WHERE p.position_id = r.position_id)
"""


def dedup_readings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dedup_readings(_readings(spark, tables_dir))


DEDUP_READINGS_SQL = "SELECT DISTINCT position_id, amount, event_time FROM stock_readings"


def readings_with_timestamps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.readings_with_timestamps(_readings(spark, tables_dir))


READINGS_WITH_TIMESTAMPS_SQL = """
SELECT position_id, amount, make_timestamp(event_time * 1000000) AS event_ts FROM stock_readings
"""


def stock_level_forecast_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stock_level_forecast(_readings(spark, tables_dir))


def stock_forecast_backtest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stock_forecast_backtest(_readings(spark, tables_dir))


def current_stock_upsert_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly batches of the readings merged into a fresh store under the scratch folder."""
    return upsert_monthly(spark, _readings(spark, tables_dir), fresh_folder(spark, "current-stock"))


CURRENT_STOCK_UPSERT_SQL = """
SELECT position_id, amount, event_time FROM (
  SELECT position_id, amount, event_time,
         row_number() OVER (PARTITION BY position_id
                            ORDER BY event_time DESC, amount DESC NULLS LAST) AS rn
  FROM stock_readings WHERE position_id IS NOT NULL AND event_time IS NOT NULL) WHERE rn = 1
"""


def registered_readings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of registered positions: together with orphan_readings, the whole table."""
    return S.registered_readings(*_both(spark, tables_dir))


REGISTERED_READINGS_SQL = """
SELECT position_id, amount, event_time FROM stock_readings r
WHERE EXISTS (SELECT 1 FROM stock_positions p WHERE p.position_id = r.position_id)
"""


def position_reading_gaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.position_reading_gaps(read_table(spark, tables_dir, "stock_readings"))


POSITION_READING_GAPS_SQL = """
SELECT position_id, previous_event_time, event_time, event_time - previous_event_time AS gap_seconds
FROM (SELECT position_id, event_time,
             lag(event_time) OVER (PARTITION BY position_id ORDER BY event_time) AS previous_event_time
      FROM stock_readings WHERE position_id IS NOT NULL AND event_time IS NOT NULL)
WHERE event_time - previous_event_time > 86400
"""


def warehouse_daily_stock_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.warehouse_daily_stock(*_both(spark, tables_dir))


WAREHOUSE_DAILY_STOCK_SQL = """
WITH days AS (SELECT DISTINCT CAST(floor(event_time / 86400) AS BIGINT) AS d FROM stock_readings WHERE event_time IS NOT NULL),
reg AS (SELECT d, position_id, upper(trim(warehouse)) AS warehouse,
               row_number() OVER (PARTITION BY d, position_id ORDER BY event_time DESC NULLS LAST,
                                  warehouse ASC NULLS FIRST, product ASC NULLS FIRST) AS rn
        FROM days JOIN stock_positions ON event_time IS NULL OR event_time < (d + 1) * 86400),
seen AS (SELECT d, position_id, amount, rank() OVER (PARTITION BY d, position_id ORDER BY event_time DESC) AS r
         FROM days JOIN stock_readings ON event_time < (d + 1) * 86400 WHERE position_id IS NOT NULL),
cur AS (SELECT d, position_id, max(amount) AS amount FROM seen WHERE r = 1 GROUP BY d, position_id)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, warehouse, CAST(count(*) AS BIGINT) AS positions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM reg JOIN cur USING (d, position_id) WHERE rn = 1 AND amount IS NOT NULL GROUP BY d, warehouse
"""


def stock_level_shifts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.stock_level_shifts(_readings(spark, tables_dir))


def preview_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 current amounts."""
    return first_rows(S.current_amounts(*_both(spark, tables_dir)), ["position_id"], 20)


PREVIEW_SQL = f"""
SELECT * FROM ({CURRENT_AMOUNTS_SQL})
ORDER BY position_id NULLS FIRST, warehouse NULLS FIRST, product NULLS FIRST, amount NULLS FIRST LIMIT 20
"""
