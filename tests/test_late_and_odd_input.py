"""Late batches, large ids next to nulls, quoted names and quarantined rows."""
from decimal import Decimal as D

from tidemark.jobs.reports import friends_by_age_job
from tidemark.jobs.stock_store import completed_batches, upsert_monthly
from tidemark.operators import stock as S
from tidemark.operators.sketches import heavy_hitters
from tidemark.plans import cascades, spend, stock
from tidemark.schemas import CUSTOMER_ORDERS, PEOPLE, STOCK_POSITIONS, STOCK_READINGS
from tidemark.sources.files import read_csv_typed, write_csv

JANUARY, FEBRUARY, MARCH = 1735700000, 1738400000, 1740800000


def test_late_months_and_new_rows_for_old_months_are_merged(spark, workdir):
    frame = lambda rows: spark.createDataFrame([(p, D(a), t) for p, a, t in rows], STOCK_READINGS)
    first = [(1, 1, JANUARY), (2, 2, MARCH)]
    later = [(1, 5, FEBRUARY), (3, 6, FEBRUARY), (2, 7, MARCH + 9), (4, 8, JANUARY)]
    upsert_monthly(spark, frame(first), f"{workdir}/a")
    got = upsert_monthly(spark, frame(later), f"{workdir}/a", run="second")
    want = upsert_monthly(spark, frame(first + later), f"{workdir}/b")
    assert sorted(got.collect()) == sorted(want.collect()) and got.count() == 4
    merged = completed_batches(spark, f"{workdir}/a")
    upsert_monthly(spark, frame(later), f"{workdir}/a", run="second")
    assert completed_batches(spark, f"{workdir}/a") == merged


def test_forecast_uses_days_older_than_a_month(spark):
    rows = lambda old: spark.createDataFrame(
        [(1, D(old), JANUARY)] + [(1, D(10), MARCH + 86400 * i) for i in range(40)], STOCK_READINGS)
    forecasts = [S.stock_level_forecast(rows(old)).first() for old in (10, 500)]
    assert forecasts[0].days_used == 41 and forecasts[0].slope_per_day != forecasts[1].slope_per_day


def test_large_ids_next_to_nulls_stay_apart(spark):
    ids = [1234567890123456123, 1234567890123456124, None]
    found = heavy_hitters(spark.createDataFrame([(i,) for i in ids * 50], "message_id long").coalesce(1), "message_id")
    assert sorted((r.message_id, r.est_rows) for r in found.collect()) == [(ids[0], 50), (ids[1], 50)]


def test_group_without_amounts_has_null_quantiles(spark):
    positions = spark.createDataFrame([(1, "W", "P", 0), (2, "W", "Q", 0)], STOCK_POSITIONS)
    readings = spark.createDataFrame([(1, None, 1), (1, None, 2), (2, D(3), 1)], STOCK_READINGS)
    got = sorted(map(tuple, S.approx_amount_quantiles(positions, readings).collect()))
    assert got == [("W", "P", None, None), ("W", "Q", D("3.00"), D("3.00"))]


def test_quarantine_tables_hold_the_rejected_rows(spark, small_dir, workdir):
    parsed = spend.parse_order_lines_from_tables(spark, small_dir, f"{workdir}/lines")
    assert sorted(spark.read.parquet(f"{workdir}/lines").collect()) == sorted(parsed.where("reason IS NOT NULL").select("value", "reason").collect())
    for name, query in (("retweets", cascades.dangling_retweets_from_tables), ("readings", stock.orphan_readings_from_tables)):
        rows = query(spark, small_dir, f"{workdir}/{name}")
        assert rows.count() == spark.read.parquet(f"{workdir}/{name}").count() > 0


def test_names_with_quotes_and_line_breaks(spark, workdir):
    people = spark.createDataFrame([(1, 'Jo "J", Jr', 30, 10), (2, "two\nlines", 30, 20), (3, None, 40, 5)], PEOPLE)
    write_csv(people, f"{workdir}/people", header=True)
    got = friends_by_age_job(spark, f"{workdir}/people")
    assert sorted((r[0], float(r[1])) for r in got.collect()) == [(30, 15.0), (40, 5.0)]


def test_files_of_numbers_are_read_by_several_tasks(spark, workdir):
    orders = spark.range(60_000).selectExpr("id AS customer_id", "id AS item_id", "CAST(1 AS decimal(18,2)) AS order_price")
    write_csv(orders.coalesce(1), f"{workdir}/orders")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert read_csv_typed(spark, f"{workdir}/orders", CUSTOMER_ORDERS).rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
