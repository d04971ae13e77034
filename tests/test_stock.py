"""Warehouse stock: the worked example, ties, nulls, ordering and the upsert store."""

from collections import Counter
from decimal import Decimal as D

import pandas as pd
from pyspark.sql import functions as F
import pytest

from tidemark.jobs.stock_store import apply_batch, current_table, upsert_monthly
from tidemark.operators import stock as S
from tidemark.schemas import STOCK_POSITIONS, STOCK_READINGS

POSITIONS = [(1, "W-1", "P-1", 1528463098), (2, "W-1", "P-2", 1528463100),
             (3, "W-2", "P-3", 1528463110), (4, "W-2", "P-4", 1528463111)]
READINGS = [(1, D("10.00"), 1528463098), (1, D("10.20"), 1528463008), (2, D("5.00"), 1528463100),
            (3, D("4.90"), 1528463100), (3, D("5.50"), 1528463111), (3, D("5.00"), 1528463105),
            (4, D("99.99"), 1528463111), (4, D("99.57"), 1528463112)]


@pytest.fixture()
def example(spark):
    return spark.createDataFrame(POSITIONS, STOCK_POSITIONS), spark.createDataFrame(READINGS, STOCK_READINGS)


def test_current_amounts_example(example):
    rows = S.current_amounts(*example).collect()
    assert [(r.position_id, r.amount) for r in rows] == [
        (1, D("10.00")), (2, D("5.00")), (3, D("5.50")), (4, D("99.57"))]


def test_stats_example(example):
    rows = S.amount_stats_by_product(*example).collect()
    got = [(r.warehouse, r.product, r.max_amount, r.min_amount, round(r.avg_amount, 6)) for r in rows]
    assert got == [("W-1", "P-1", D("10.20"), D("10.00"), 10.1), ("W-1", "P-2", D("5.00"), D("5.00"), 5.0),
                   ("W-2", "P-3", D("5.50"), D("4.90"), round(15.4 / 3, 6)),
                   ("W-2", "P-4", D("99.99"), D("99.57"), 99.78)]
    assert S.amount_stats_by_position(*example).count() == 4


def test_ties_and_null_times(spark):
    positions = spark.createDataFrame([(1, "W", "P", 0), (2, "W", "P", 0), (2, "W", "P", 0)], STOCK_POSITIONS)
    readings = spark.createDataFrame(
        [(1, D("1.00"), 5), (1, D("2.00"), 5), (1, D("9.00"), None), (1, D("3.00"), 4),
         (2, D("7.00"), None), (2, None, None), (None, D("8.00"), 9)],
        STOCK_READINGS,
    )
    got = Counter((r.position_id, r.amount) for r in S.current_amounts(positions, readings).collect())
    # Position 1: both readings at time 5. Position 2: all times null, so all readings,
    # repeated for its repeated register row.
    assert got == Counter([(1, D("1.00")), (1, D("2.00"))] + [(2, D("7.00")), (2, None)] * 2)


def test_shared_product_gives_two_position_rows(spark):
    positions = spark.createDataFrame([(1, "W", "P", 0), (2, "W", "P", 0), (3, "W", "Q", 0)], STOCK_POSITIONS)
    readings = spark.createDataFrame([(1, D("1.00"), 1), (1, D("3.00"), 2), (2, D("8.00"), 1), (9, D("5.00"), 1)],
                                     STOCK_READINGS)
    by_pos = sorted((r.max_amount, r.avg_amount) for r in S.amount_stats_by_position(positions, readings).collect())
    assert by_pos == [(D("3.00"), 2.0), (D("8.00"), 8.0)]
    by_prod = [(r.product, r.avg_amount) for r in S.amount_stats_by_product(positions, readings).collect()]
    assert by_prod == [("P", 4.0)]
    levels = {(r.level, r.warehouse, r.product): r.readings for r in S.amount_stats_rollup(positions, readings).collect()}
    assert levels == {("product", "W", "P"): 3, ("warehouse", "W", None): 3, ("all", None, None): 3}


def test_stock_changes_across_hours(spark):
    # Made-up readings crossing hour boundaries, with a tie and an exact repeat.
    rows = [(1, D("5.00"), 3599), (1, D("4.00"), 3599), (1, D("6.00"), 3600), (1, D("6.00"), 3600),
            (1, None, 10_000), (1, D("1.00"), 90_000), (2, D("1.00"), 7200), (None, D("1.00"), 1)]
    got = S.stock_changes(spark.createDataFrame(rows, STOCK_READINGS)).collect()
    pdf = pd.DataFrame([r for r in rows if r[0] is not None], columns=["p", "a", "t"])
    pdf["nulls_first"] = pdf["a"].isna()
    pdf = pdf.sort_values(["p", "t", "nulls_first", "a"], ascending=[True, True, False, True])
    expected = []
    for _, g in pdf.groupby("p"):
        prev = None
        for _, r in g.iterrows():
            a = None if pd.isna(r.a) else r.a
            expected.append((r.p, r.t, a, prev, None if a is None or prev is None else a - prev))
            prev = a
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_latest_and_as_of(spark):
    readings = spark.createDataFrame([(1, D("1.00"), 10), (1, D("2.00"), 20), (1, D("3.00"), 20), (2, D("4.00"), 30)],
                                     STOCK_READINGS)
    got = sorted((r.position_id, r.amount, r.as_of_time) for r in S.stock_as_of(readings, 20).collect())
    assert got == [(1, D("2.00"), 20), (1, D("3.00"), 20)]


def test_out_of_stock_and_totals(spark):
    positions = spark.createDataFrame([(1, " w-1 ", "P", 1), (1, "W-2", "P", 2), (2, "W-1", "Q", 1), (3, "W-1", "R", 1)],
                                      STOCK_POSITIONS)
    readings = spark.createDataFrame(
        [(1, D("0.00"), 5), (1, D("0.00"), 5), (2, D("0.00"), 5), (2, None, 5), (3, D("7.00"), 1), (4, D("0.00"), 1)],
        STOCK_READINGS,
    )
    assert [(r.position_id, r.since) for r in S.out_of_stock_positions(positions, readings).collect()] == [(1, 5)]
    totals = {r.warehouse: (r.positions, r.total_amount) for r in S.warehouse_stock_totals(positions, readings).collect()}
    assert totals == {"W-2": (1, D("0.00")), "W-1": (2, D("7.00"))}


def test_stale_and_orphans(spark):
    positions = spark.createDataFrame([(1, "W", "P", 0), (2, "W", "P", 0), (3, "W", "P", 0)], STOCK_POSITIONS)
    readings = spark.createDataFrame([(1, D("1.00"), 95), (2, D("1.00"), 50), (2, D("1.00"), 120), (9, D("1.00"), 1),
                                      (None, D("1.00"), 1)], STOCK_READINGS)
    stale = sorted((r.position_id, r.last_event_time) for r in
                   S.stale_positions(positions, readings, cutoff=100, window_seconds=10).collect())
    assert stale == [(2, 50), (3, None)]
    orphans = sorted((r.position_id or 0, r.reason) for r in S.orphan_readings(positions, readings).collect())
    assert orphans == [(0, "null_position"), (9, "unregistered")]
    assert S.registered_readings(positions, readings).count() + len(orphans) == readings.count()


def test_daily_summary_closing(spark):
    rows = [(1, D("3.00"), 100), (1, D("1.00"), 200), (1, D("2.00"), 200), (1, None, 300), (1, D("9.00"), 86_400)]
    got = sorted((str(r.day), r.readings, r.closing_amount) for r in S.daily_stock_summary(spark.createDataFrame(rows, STOCK_READINGS)).collect())
    assert got == [("1970-01-01", 4, D("2.00")), ("1970-01-02", 1, D("9.00"))]


def test_outliers(spark):
    rows = [(1, D("10.00"), i) for i in range(30)] + [(1, D("100.00"), 99), (2, D("5.00"), 1), (2, D("5.00"), 2)]
    got = S.reading_outliers(spark.createDataFrame(rows, STOCK_READINGS)).collect()
    assert [(r.position_id, r.event_time) for r in got] == [(1, 99)] and got[0].z > 3


def test_register_latest(spark):
    positions = spark.createDataFrame([(1, "B", "x", 5), (1, "A", "y", 5), (1, "C", "z", None), (2, None, None, None)],
                                      STOCK_POSITIONS)
    got = sorted(map(tuple, S.position_register_latest(positions).collect()), key=str)
    assert got == [(1, "A", "y", 5, 3), (2, None, None, None, 1)]


def test_forecast_follows_trend(spark):
    rows = [(1, D(str(10 + d)), d * 86_400 + 10) for d in range(10)] + [(2, D("4.00"), 5)]
    got = {r.position_id: r.forecast_amount for r in S.stock_level_forecast(spark.createDataFrame(rows, STOCK_READINGS)).collect()}
    assert got == {1: D("20.00"), 2: D("4.00")}


def test_backtest_holds_out_last_day(spark):
    rows = [(1, D(str(10 + d)), d * 86_400 + 10) for d in range(10)] + [(2, D("4.00"), 5), (3, D("1.00"), 5),
                                                                         (3, D("9.00"), 86_405)]
    got = {r.position_id: (r.actual_amount, r.forecast_amount, r.abs_error)
           for r in S.stock_forecast_backtest(spark.createDataFrame(rows, STOCK_READINGS)).collect()}
    assert got == {1: (D("19.00"), D("19.00"), D("0.00")), 3: (D("9.00"), D("1.00"), D("8.00"))}


def _month_rows():
    # Made-up readings over three months, with a late row and a tie at equal time.
    jan, feb, mar = 1735689600, 1738368000, 1740787200
    return [(1, D("1.00"), jan + 10), (1, D("2.00"), feb + 10), (1, D("0.50"), jan + 20), (2, D("3.00"), mar + 5),
            (2, D("4.00"), mar + 5), (2, None, mar + 5), (None, D("9.00"), jan), (3, D("1.00"), None)]


def test_upsert_store_laws(spark, workdir):
    readings = spark.createDataFrame(_month_rows(), STOCK_READINGS)
    final = sorted(map(tuple, upsert_monthly(spark, readings, f"{workdir}/a").collect()))
    assert final == [(1, D("2.00"), 1738368010), (2, D("4.00"), 1740787205)]
    # Resume: a second run over the same store merges nothing new and changes nothing.
    assert sorted(map(tuple, upsert_monthly(spark, readings, f"{workdir}/a").collect())) == final
    # Re-applying a batch leaves the table unchanged.
    again = apply_batch(spark, f"{workdir}/a", "9999-99", readings)
    assert sorted(map(tuple, again.collect())) == final
    # Batch boundaries and order do not matter.
    rev = apply_batch(spark, f"{workdir}/b", "1", readings.where("event_time >= 1740787200"))
    rev = apply_batch(spark, f"{workdir}/b", "2", readings.where("event_time < 1740787200"))
    assert sorted(map(tuple, rev.collect())) == final
    assert current_table(spark, f"{workdir}/empty").count() == 0


def test_current_amounts_plan_limits_before_shuffle(spark, small_dir):
    from tidemark.plans.stock import current_amounts_from_tables

    df = current_amounts_from_tables(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(position_id)]" in scan


def test_amount_quantiles_on_a_large_group(spark):
    n = 40_000
    readings = spark.range(n).select(
        (F.col("id") % 3).alias("position_id"),
        ((F.col("id") * 7919 % 100_003) / 100).cast("decimal(18,2)").alias("amount"),
        F.col("id").alias("event_time"),
    )
    positions = spark.createDataFrame([(0, "W", "P", 0), (1, "W", "P", 0), (2, "W", "Q", 0), (2, "W", "Q", 0)],
                                      STOCK_POSITIONS)
    got = {(r.warehouse, r.product): (r.p50, r.p90) for r in S.approx_amount_quantiles(positions, readings).collect()}
    amounts = readings.select("position_id", "amount").collect()
    for (w, p), ids in {("W", "P"): [0, 1], ("W", "Q"): [2, 2]}.items():
        values = sorted(a for pid in ids for (q, a) in amounts if q == pid)
        for quantile, value in zip((0.5, 0.9), got[(w, p)]):
            target = -(-int(quantile * len(values) * 1000) // 1000)
            lo = values.index(value) + 1
            hi = len(values) - values[::-1].index(value)
            assert max(lo - target, target - hi, 0) <= 0.01 * len(values)


def test_hot_position_join_can_be_split(spark, workdir):
    # One position holds a third of the readings, spread over several input files.
    readings = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("position_id"),
        (F.col("id") % 100).cast("decimal(18,2)").alias("amount"),
        F.col("id").alias("event_time"),
    )
    readings.repartition(8).write.parquet(f"{workdir}/r")
    spark.range(0, 30_000, 2).select(F.col("id").alias("position_id")).repartition(8).write.parquet(f"{workdir}/p")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        positions = spark.read.parquet(f"{workdir}/p")
        for df in (S.orphan_readings(positions, spark.read.parquet(f"{workdir}/r")),
                   S.reading_outliers(spark.read.parquet(f"{workdir}/r"))):
            df.collect()
            assert "SortMergeJoin(skew=true)" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_gaps_longer_than_a_day(spark):
    day = 86_400
    times = [10, 10, 10 + day, 11 + 2 * day, 5 * day, None]
    readings = spark.createDataFrame([(1, None, t) for t in times] + [(None, None, 9 * day)], "position_id long, amount decimal(18,2), event_time long")
    assert sorted(map(tuple, S.position_reading_gaps(readings).collect())) == [
        (1, 10 + day, 11 + 2 * day, day + 1), (1, 11 + 2 * day, 5 * day, 3 * day - 11)]


def test_positions_without_any_reading_time(spark):
    positions = spark.createDataFrame([(1, " w-1", "P", 5), (2, "W-1", "P", 5), (3, "W-1", "P", 5)], STOCK_POSITIONS)
    readings = spark.createDataFrame(
        [(1, D("2.00"), None), (1, D("3.00"), None), (2, D("0.00"), None), (2, D("0.00"), None), (3, D("9.00"), None), (3, D("0.00"), 7)],
        STOCK_READINGS,
    )
    assert sorted(map(tuple, S.out_of_stock_positions(positions, readings).collect())) == [(2, None), (3, 7)]
    assert [tuple(r) for r in S.warehouse_stock_totals(positions, readings).collect()] == [("W-1", 3, D("3.00"))]
