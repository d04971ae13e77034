"""Streaming jobs over multi-file sources: arrival order, restarts, late rows."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from tidemark.operators import cascades as C
from tidemark.operators import stock as S
from tidemark.operators.spend import customer_spend_from_lines
from tidemark.schemas import MESSAGES, ORDER_LINES, RETWEETS, STOCK_POSITIONS, STOCK_READINGS
from tidemark.streaming import jobs as J
from tidemark.streaming.io import run, stream_table


def add_file(spark, tables, name, rows, schema):
    """Append one more file to the folder-backed table ``name``."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tables}/{name}.parquet")


def one_file_at_a_time(spark, tables, name, schema):
    return stream_table(spark, tables, name, schema, max_files_per_trigger=1)


def bag(df):
    return sorted(map(tuple, df.collect()), key=str)


# Made-up readings in three files: late rows, ties, repeats, nulls, an unknown position.
READING_FILES = [
    [(1, D("1.00"), 100), (1, D("2.00"), 200), (2, D("5.00"), 50), (None, D("1.00"), 10)],
    [(1, D("0.50"), 150), (1, D("3.00"), 200), (2, D("5.00"), 50), (9, D("7.00"), 7200)],
    [(1, None, 200), (2, D("6.00"), 40), (2, D("5.00"), 50), (3, D("1.00"), None)],
]
POSITIONS = [(1, "W", "P", 0), (2, "W", "Q", 0), (2, "W", "Q", 0), (3, None, "P", 0)]


def test_current_amounts_restart(spark, workdir):
    tables, out = f"{workdir}/tables", f"{workdir}/out"
    for rows in READING_FILES[:2]:
        add_file(spark, tables, "stock_readings", rows, STOCK_READINGS)
    run(J.start_current_amounts(one_file_at_a_time(spark, tables, "stock_readings", STOCK_READINGS), out))
    add_file(spark, tables, "stock_readings", READING_FILES[2], STOCK_READINGS)
    run(J.start_current_amounts(one_file_at_a_time(spark, tables, "stock_readings", STOCK_READINGS), out))
    full = spark.read.parquet(f"{tables}/stock_readings.parquet")
    assert bag(J.read_current_amounts(spark, out)) == bag(S.current_reading(full))


def test_amount_stats_restart_counts_once(spark, workdir):
    tables, out = f"{workdir}/tables", f"{workdir}/out"
    positions = spark.createDataFrame(POSITIONS, STOCK_POSITIONS)
    add_file(spark, tables, "stock_readings", READING_FILES[0], STOCK_READINGS)
    run(J.start_amount_stats_by_product(one_file_at_a_time(spark, tables, "stock_readings", STOCK_READINGS), positions, out))
    run(J.start_amount_stats_by_product(one_file_at_a_time(spark, tables, "stock_readings", STOCK_READINGS), positions, out))
    for rows in READING_FILES[1:]:
        add_file(spark, tables, "stock_readings", rows, STOCK_READINGS)
    run(J.start_amount_stats_by_product(one_file_at_a_time(spark, tables, "stock_readings", STOCK_READINGS), positions, out))
    full = spark.read.parquet(f"{tables}/stock_readings.parquet")
    assert bag(J.read_amount_stats_by_product(spark, out)) == bag(S.amount_stats_by_product(positions, full))


def test_dedup_orphans_and_hours(spark, workdir):
    tables = f"{workdir}/tables"
    for rows in READING_FILES:
        add_file(spark, tables, "stock_readings", rows, STOCK_READINGS)
    positions = spark.createDataFrame(POSITIONS, STOCK_POSITIONS)
    full = spark.read.parquet(f"{tables}/stock_readings.parquet")
    run(J.start_dedup_readings(one_file_at_a_time(spark, tables, "stock_readings", STOCK_READINGS), f"{workdir}/dedup"))
    run(J.start_dedup_readings(one_file_at_a_time(spark, tables, "stock_readings", STOCK_READINGS), f"{workdir}/dedup"))
    assert bag(J.read_dedup_readings(spark, f"{workdir}/dedup")) == bag(S.dedup_readings(full))
    run(J.start_orphan_routing(one_file_at_a_time(spark, tables, "stock_readings", STOCK_READINGS), positions, f"{workdir}/orph"))
    assert bag(J.read_orphan_readings(spark, f"{workdir}/orph")) == bag(S.orphan_readings(positions, full))
    assert J.read_registered_readings(spark, f"{workdir}/orph").count() == S.registered_readings(positions, full).count()
    run(J.start_hourly_reading_stats(one_file_at_a_time(spark, tables, "stock_readings", STOCK_READINGS), f"{workdir}/hours"))
    hours = {r.window_start.hour: (r.readings, r.total_amount) for r in J.read_hourly_reading_stats(spark, f"{workdir}/hours").collect()}
    assert hours == {0: (10, D("28.50")), 2: (1, D("7.00"))}


def test_retweet_counts_any_wave_order(spark, workdir):
    tables, out = f"{workdir}/tables", f"{workdir}/out"
    messages = spark.createDataFrame([(1, 11), (1, 11), (3, 13)], MESSAGES)
    # Second-wave rows arrive before the first-wave rows they extend.
    files = [[(2, 3, 11), (2, 4, 11), (4, 1, 13)], [(1, 2, 11), (3, 4, 13)], [(1, 2, 11), (2, None, 11), (9, 9, 99)]]
    for rows in files[:2]:
        add_file(spark, tables, "retweets", rows, RETWEETS)

    def once():
        run(J.start_retweet_counts(one_file_at_a_time(spark, tables, "retweets", RETWEETS), messages, out))

    once()
    add_file(spark, tables, "retweets", files[2], RETWEETS)
    once()
    full = spark.read.parquet(f"{tables}/retweets.parquet")
    assert bag(J.read_retweet_counts(spark, out)) == bag(C.retweet_counts(messages, full))
    firsts = f"{workdir}/first"
    run(J.start_first_wave_counts(stream_table(spark, tables, "retweets", RETWEETS), messages, firsts))
    expected = C.first_wave(messages, full).groupBy("user_id", "message_id").agg(F.count(F.lit(1)))
    assert bag(J.read_first_wave_counts(spark, firsts)) == bag(expected)


def test_customer_spend_stream(spark, workdir):
    tables, out = f"{workdir}/tables", f"{workdir}/out"
    # Made-up raw order lines split over two files.
    files = [[("1,2,3.00",), ("bad",), ("2,1,1.50",)], [("1,9,0.25",), ("",), ("1,9,0.25",)]]
    add_file(spark, tables, "order_lines", files[0], ORDER_LINES)
    run(J.start_customer_spend(one_file_at_a_time(spark, tables, "order_lines", ORDER_LINES), out))
    add_file(spark, tables, "order_lines", files[1], ORDER_LINES)
    run(J.start_customer_spend(one_file_at_a_time(spark, tables, "order_lines", ORDER_LINES), out))
    full = spark.read.parquet(f"{tables}/order_lines.parquet")
    assert bag(J.read_customer_spend(spark, out)) == bag(customer_spend_from_lines(full))
    assert sorted(r.reason for r in J.read_unusable_lines(spark, out).collect()) == ["empty", "too_few_fields"]


def test_batch_writer_lands_each_batch_once(spark, workdir):
    import os

    from tidemark.streaming.io import batch_writer, read_batches

    path = f"{workdir}/log"
    write = batch_writer(path)
    rows = spark.createDataFrame([(1, D("1.00"), 5)], STOCK_READINGS)
    write(rows, 0)
    write(rows, 0)  # a replay of a batch that already committed
    os.makedirs(f"{path}/batch_id=1/attempt=crashed/_temporary/0")  # a write that died mid-way
    write(spark.createDataFrame([(2, D("2.00"), 6)], STOCK_READINGS), 1)
    got = sorted(map(tuple, read_batches(spark, path, STOCK_READINGS).collect()))
    assert got == [(1, D("1.00"), 5, 0), (2, D("2.00"), 6, 1)]


def test_change_log_compaction(spark, workdir):
    import os

    from tidemark.sources.files import committed_attempts
    from tidemark.streaming.io import batch_writer, read_latest

    schema = J.CURRENT_SCHEMA
    path = f"{workdir}/log"
    write = batch_writer(path, schema, ["position_id"], compact_every=2)
    batches = [[(1, D("1.00"), 1)], [(2, D("2.00"), 2)], [(1, D("3.00"), 3)], [(3, D("4.00"), 4)], [(2, None, 5)]]
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, schema), i)
    assert sorted(os.listdir(f"{path}/_snapshots")) == ["upto=1", "upto=3"]
    assert list(committed_attempts(spark, path, "batch_id", after=3)) == ["4"]
    got = sorted(map(tuple, read_latest(spark, path, schema, ["position_id"]).collect()), key=str)
    assert got == [(1, D("3.00"), 3), (2, None, 5), (3, D("4.00"), 4)]
    as_of_1 = sorted(map(tuple, read_latest(spark, path, schema, ["position_id"], upto=1).collect()))
    assert as_of_1 == [(1, D("1.00"), 1), (2, D("2.00"), 2)]


def test_cascade_reach_any_order(spark, workdir):
    tables, out = f"{workdir}/tables", f"{workdir}/out"
    messages = spark.createDataFrame([(1, 11), (1, 11), (2, 11), (3, 13), (9, 19), (None, 13)], MESSAGES)
    # Made-up retweets: the ends of a chain come before its start; a cycle, repeats, nulls, a self-retweet.
    files = [
        [(5, 6, 11), (6, 7, 11), (3, 3, 13), (2, 8, 11), (7, None, 11)],
        [(4, 5, 11), (7, 4, 11), (5, 6, 11), (3, 1, 13), (None, 1, 13)],
        [(1, 4, 11), (1, 2, 13), (2, 3, 13), (1, 4, 11), (2, 6, 12)],
    ]
    for i, rows in enumerate(files):
        add_file(spark, tables, "retweets", rows, RETWEETS)
        if i != 1:  # the second run resumes with two files
            run(J.start_cascade_reach(one_file_at_a_time(spark, tables, "retweets", RETWEETS), messages, out))
    full = spark.read.parquet(f"{tables}/retweets.parquet")
    wanted = bag(C.cascade_reach(messages, full).drop("max_depth"))
    assert wanted and bag(J.read_cascade_reach(spark, out)) == wanted


def test_silent_positions_with_late_readings(spark, workdir):
    tables, out, day = f"{workdir}/tables", f"{workdir}/out", 86_400
    # Made-up readings: the last file breaks up one silence, ends another and starts a third.
    files = [
        [(1, None, 0), (1, D("1.00"), 20 * day), (2, D("1.00"), 13 * day), (3, D("1.00"), None), (None, D("1.00"), 99 * day)],
        [(4, D("1.00"), 21 * day), (4, D("1.00"), 14 * day), (2, D("1.00"), 13 * day)],
        [(1, D("1.00"), 7 * day), (1, D("1.00"), 14 * day), (2, D("1.00"), 27 * day)],
    ]
    seen = []
    for rows in files:
        add_file(spark, tables, "stock_readings", rows, STOCK_READINGS)
        run(J.start_silent_positions(one_file_at_a_time(spark, tables, "stock_readings", STOCK_READINGS), out))
        seen.append(bag(J.read_silent_positions(spark, out)))
    assert seen == [[(1, 0, 20 * day)], [(1, 0, 20 * day), (2, 13 * day, None)], [(2, 13 * day, 27 * day)]]
