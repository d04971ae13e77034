"""Warehouse stock: a register of positions and a log of absolute readings.

``positions(position_id, warehouse, product, event_time)`` registers a
position (ids may repeat: exact repeats or re-registrations);
``readings(position_id, amount, event_time)`` are absolute stock readings, the
newest per position being its current amount.

One position may hold a large share of all readings, so no operator here puts
all readings of a position into one task. Per-position statistics are
partial aggregates before any join; "latest reading" filters use ``rank() == 1``,
for which Spark inserts a partial window-group limit before the shuffle so
only each map task's leaders move; ordered scans (previous reading) are
partitioned by position *and hour*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.functions.time import epoch_to_timestamp, hour_bucket, utc_day
from tidemark.session import cut_lineage

# Sorts after every real epoch-second time when negated times are compared.
_LAST = 2**62


def _known(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("position_id").isNotNull())


def latest_readings(readings: DataFrame) -> DataFrame:
    """Readings at each position's greatest non-null event_time, ties kept.

    A position whose readings all have a null time keeps all of them.
    """
    order = Window.partitionBy("position_id").orderBy(F.col("event_time").desc_nulls_last())
    return (
        _known(readings)
        .withColumn("_rank", F.rank().over(order))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def registered_ids(positions: DataFrame) -> DataFrame:
    """Distinct non-null registered position ids."""
    return positions.where(F.col("position_id").isNotNull()).select("position_id").distinct()


def per_position_amounts(readings: DataFrame) -> DataFrame:
    """One row per position id: reading count and max / min / sum / count of amounts."""
    return _known(readings).groupBy("position_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count("amount").alias("n_amounts"),
        F.sum("amount").alias("sum_amount"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
    )


def _mean(total: str, count: str) -> F.Column:
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))


def latest_event_times(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Newest reading time per registered position row, sorted by position."""
    latest = _known(readings).groupBy("position_id").agg(
        F.max("event_time").alias("latest_event_time")
    )
    return (
        positions.select("position_id", "warehouse", "product")
        .join(latest, "position_id")
        .orderBy("position_id")
    )


def current_amounts(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Current amount of each registered position row: its latest reading(s)."""
    current = latest_readings(readings).select("position_id", "amount")
    return (
        positions.select("position_id", "warehouse", "product")
        .join(current, "position_id")
        .orderBy("position_id")
    )


def amount_stats_by_position(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Max / min / mean amount per (position, warehouse, product); the id is then dropped."""
    stats = positions.select("position_id", "warehouse", "product").join(
        per_position_amounts(readings), "position_id"
    )
    return (
        stats.groupBy("position_id", "warehouse", "product")
        .agg(
            F.max("max_amount").alias("max_amount"),
            F.min("min_amount").alias("min_amount"),
            F.sum("sum_amount").alias("sum_amount"),
            F.sum("n_amounts").alias("n_amounts"),
        )
        .select(
            "warehouse", "product", "max_amount", "min_amount",
            _mean("sum_amount", "n_amounts").alias("avg_amount"),
        )
        .orderBy("warehouse", "product")
    )


def amount_stats_by_product(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Max / min / mean amount per (warehouse, product) over every reading of its positions."""
    return (
        _stat_pairs(positions, readings)
        .groupBy("warehouse", "product")
        .agg(
            F.max("max_amount").alias("max_amount"),
            F.min("min_amount").alias("min_amount"),
            F.sum("sum_amount").alias("sum_amount"),
            F.sum("n_amounts").alias("n_amounts"),
        )
        .select(
            "warehouse", "product", "max_amount", "min_amount",
            _mean("sum_amount", "n_amounts").alias("avg_amount"),
        )
        .orderBy("warehouse", "product")
    )


def _stat_pairs(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Each position row with its position's pre-aggregated reading statistics."""
    return positions.select("position_id", "warehouse", "product").join(
        per_position_amounts(readings), "position_id"
    )


def amount_stats_rollup(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Statistics per (warehouse, product), per warehouse and overall in one result."""
    rolled = _stat_pairs(positions, readings).rollup("warehouse", "product").agg(
        F.grouping_id().alias("_level"),
        F.sum("n_readings").alias("readings"),
        F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount"),
        F.sum("sum_amount").alias("sum_amount"),
        F.sum("n_amounts").alias("n_amounts"),
    )
    level = (
        F.when(F.col("_level") == 0, "product")
        .when(F.col("_level") == 1, "warehouse")
        .otherwise("all")
    )
    return rolled.select(
        level.alias("level"), "warehouse", "product",
        F.col("readings").cast("bigint").alias("readings"),
        "max_amount", "min_amount",
        _mean("sum_amount", "n_amounts").alias("avg_amount"),
    )


def approx_amount_quantiles(
    positions: DataFrame, readings: DataFrame, sketch_size: int = 1000
) -> DataFrame:
    """Approximate median and 90th percentile of amounts per (warehouse, product).

    Amounts (in cents) are summarised per position in a mergeable KLL quantile
    sketch, a partial aggregate that never gathers a position's readings in one
    task. The per-position sketches, one row per position, are joined to the
    register and merged per (warehouse, product); a position registered twice
    contributes its sketch twice, as its readings pair twice. With the default
    size the rank error stays well below 1% of n, and groups smaller than the
    sketch are exact. A group whose amounts are all null has null quantiles.
    """
    cents = (F.col("amount") * 100).cast("bigint")
    sketches = (
        _known(readings)
        .groupBy("position_id")
        .agg(F.kll_sketch_agg_bigint(cents, sketch_size).alias("sketch"))
    )
    merged = (
        positions.select("position_id", "warehouse", "product")
        .join(sketches, "position_id")
        .groupBy("warehouse", "product")
        .agg(F.kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"))
    )
    return merged.select(
        "warehouse", "product", _cents_quantile(0.5).alias("p50"), _cents_quantile(0.9).alias("p90")
    )


def _cents_quantile(q: float) -> F.Column:
    cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
    amount = (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    return F.when(F.kll_sketch_get_n_bigint("sketch") > 0, amount)


def position_register_latest(positions: DataFrame) -> DataFrame:
    """Latest registration per position id, with the number of registrations.

    Greatest event_time wins (null lowest), then warehouse and product
    ascending with nulls first. A single aggregation, no window.
    """
    preferred = F.min(
        F.struct(
            F.coalesce(-F.col("event_time"), F.lit(_LAST)).alias("k"),
            F.col("warehouse").alias("warehouse"),
            F.col("product").alias("product"),
            F.col("event_time").alias("event_time"),
        )
    )
    return (
        positions.where(F.col("position_id").isNotNull())
        .groupBy("position_id")
        .agg(preferred.alias("r"), F.count(F.lit(1)).alias("registrations"))
        .select("position_id", "r.warehouse", "r.product", "r.event_time", "registrations")
    )


def out_of_stock_positions(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Registered positions whose current readings are all exactly zero.

    ``max(struct(time, not_zero))`` finds in one partial aggregation whether
    any reading tied at the latest time is non-zero or null. A null time is
    lowest, so it counts only for a position that has no other; ``since`` is
    then null.
    """
    flag = (F.col("amount").isNull() | (F.col("amount") != 0)).cast("int")
    latest = (
        _known(readings)
        .groupBy("position_id")
        .agg(F.max(F.struct(F.col("event_time").alias("t"), flag.alias("not_zero"))).alias("m"))
        .where(F.col("m.not_zero") == 0)
        .select("position_id", F.col("m.t").alias("since"))
    )
    return latest.join(registered_ids(positions), "position_id", "left_semi")


def current_reading(readings: DataFrame) -> DataFrame:
    """``(position_id, amount, event_time)``: one reading per position.

    The greatest event_time, ties broken by the greatest amount (null lowest);
    readings without a time are ignored.
    """
    return (
        _known(readings)
        .where(F.col("event_time").isNotNull())
        .groupBy("position_id")
        .agg(F.max(F.struct(F.col("event_time").alias("t"), F.col("amount").alias("a"))).alias("m"))
        .select("position_id", F.col("m.a").alias("amount"), F.col("m.t").alias("event_time"))
    )


def warehouse_stock_totals(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Total current stock and stocked positions per normalised warehouse code.

    A position's stock is its greatest amount at its latest time, or of all its
    readings if none has a time: as the lowest value, a null time wins only there.
    """
    registration = position_register_latest(positions).select(
        "position_id", F.upper(F.trim("warehouse")).alias("warehouse")
    )
    newest = F.max(F.struct("event_time", "amount"))["amount"]
    current = _known(readings).groupBy("position_id").agg(newest.alias("amount")).where(F.col("amount").isNotNull())
    return (
        registration.join(current, "position_id")
        .groupBy("warehouse")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        )
    )


def reading_outliers(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population deviations from their position's mean.

    The per-position statistics (one row per position) are stored as a table
    before the join, so the join reads two plain scans and adaptive execution
    can split the partition of a position holding a large share of readings.
    """
    amounts = _known(readings).where(F.col("amount").isNotNull())
    stats = cut_lineage(
        amounts.groupBy("position_id")
        .agg(
            F.avg(F.col("amount").cast("double")).alias("mean"),
            F.stddev_pop(F.col("amount").cast("double")).alias("sd"),
        )
        .where(F.col("sd") > 0),
        "position-stats",
    )
    z = (F.col("amount").cast("double") - F.col("mean")) / F.col("sd")
    return (
        amounts.join(stats, "position_id")
        .where(F.abs(F.col("amount").cast("double") - F.col("mean")) > threshold * F.col("sd"))
        .select("position_id", "event_time", "amount", z.alias("z"))
    )


def stock_as_of(readings: DataFrame, instant: int) -> DataFrame:
    """Each position's readings at its latest time not after ``instant`` (ties kept)."""
    upto = _known(readings).where(F.col("event_time") <= instant)
    return latest_readings(upto).select(
        "position_id", "amount", F.col("event_time").alias("as_of_time")
    )


def stock_changes(readings: DataFrame) -> DataFrame:
    """Change between each reading and the position's previous reading.

    Order per position: event_time, then amount ascending with nulls first.
    The ordered scan is partitioned by (position, hour), so a position with a
    huge history is spread over many tasks; the first reading of each hour
    takes its predecessor from the last reading of the position's previous
    non-empty hour, found on the much smaller per-hour summary.
    """
    timed = (
        _known(readings)
        .where(F.col("event_time").isNotNull())
        .withColumn("_hour", hour_bucket(F.col("event_time")))
    )
    in_hour = Window.partitionBy("position_id", "_hour").orderBy(
        "event_time", F.asc_nulls_first("amount")
    )
    ordered = timed.withColumn("_prev", F.lag("amount").over(in_hour)).withColumn(
        "_first", F.row_number().over(in_hour) == 1
    )
    last_of_hour = timed.groupBy("position_id", "_hour").agg(
        F.max(F.struct(F.col("event_time"), F.col("amount"))).alias("_last")
    )
    by_hour = Window.partitionBy("position_id").orderBy("_hour")
    carried = last_of_hour.select(
        "position_id", "_hour", F.lag("_last.amount").over(by_hour).alias("_carry")
    )
    previous = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return (
        ordered.join(carried, ["position_id", "_hour"])
        .select(
            "position_id",
            "event_time",
            "amount",
            previous.cast("decimal(18,2)").alias("previous_amount"),
        )
        .withColumn(
            "change",
            (F.col("amount") - F.col("previous_amount")).cast("decimal(19,2)"),
        )
    )


def daily_stock_summary(readings: DataFrame) -> DataFrame:
    """Per position and UTC day: readings, lowest, highest and closing amount."""
    closing = F.max(
        F.when(
            F.col("amount").isNotNull(),
            F.struct(F.col("event_time").alias("t"), F.col("amount").alias("a")),
        )
    )
    return (
        _known(readings)
        .where(F.col("event_time").isNotNull())
        .groupBy("position_id", utc_day(F.col("event_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            closing.alias("_close"),
        )
        .select("position_id", "day", "readings", "min_amount", "max_amount",
                F.col("_close.a").alias("closing_amount"))
    )


def stale_positions(
    positions: DataFrame, readings: DataFrame, cutoff: int, window_seconds: int = 7 * 86_400
) -> DataFrame:
    """Registered positions with no reading in ``[cutoff - window, cutoff)``."""
    t = F.col("event_time")
    per_position = _known(readings).groupBy("position_id").agg(
        F.max(F.when(t < cutoff, t)).alias("last_event_time"),
        F.max(((t >= cutoff - window_seconds) & (t < cutoff)).cast("int")).alias("_recent"),
    )
    return (
        registered_ids(positions)
        .join(per_position, "position_id", "left")
        .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
        .select("position_id", "last_event_time")
    )


def orphan_readings(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings of no registered position, with the reason.

    An anti-join against the raw register: repeated ids on the right cannot
    repeat rows, and with no aggregate on the right the join keeps the plain
    shuffle-and-sort shape for which adaptive execution splits a hot
    position's partition.
    """
    register = positions.where(F.col("position_id").isNotNull()).select("position_id")
    return readings.join(register, "position_id", "left_anti").select(
        "position_id", "amount", "event_time",
        F.when(F.col("position_id").isNull(), F.lit("null_position"))
        .otherwise(F.lit("unregistered")).alias("reason"),
    )


def registered_readings(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings of registered positions: the complement of ``orphan_readings``."""
    register = positions.where(F.col("position_id").isNotNull()).select("position_id")
    return readings.join(register, "position_id", "left_semi")


def dedup_readings(readings: DataFrame) -> DataFrame:
    """Readings with exact repeats removed (nulls equal to each other)."""
    return readings.select("position_id", "amount", "event_time").distinct()


def readings_with_timestamps(readings: DataFrame) -> DataFrame:
    """Readings with the epoch-second time as a timestamp."""
    return readings.select(
        "position_id", "amount", epoch_to_timestamp(F.col("event_time")).alias("event_ts")
    )


def _daily_closes(readings: DataFrame) -> DataFrame:
    return daily_stock_summary(readings).where(F.col("closing_amount").isNotNull()).select(
        "position_id", "day", "closing_amount"
    )


def _trend_fit(closes: DataFrame) -> DataFrame:
    """Least-squares line of closing amount against day over all of each position's days."""
    dated = (
        closes.withColumn("_x", F.unix_date("day").cast("double"))
        .withColumn("_y", F.col("closing_amount").cast("double"))
    )
    return dated.groupBy("position_id").agg(
        F.max("day").alias("last_day"),
        F.max_by("closing_amount", "day").alias("last_amount"),
        F.count(F.lit(1)).alias("days_used"),
        F.regr_slope("_y", "_x").alias("_slope"),
        F.regr_intercept("_y", "_x").alias("_intercept"),
    )


def _predict(day: F.Column) -> F.Column:
    """Trend value at ``day`` (never below zero); the last close when there is no trend."""
    trend = F.col("_intercept") + F.col("_slope") * F.unix_date(day).cast("double")
    estimate = F.when(F.col("_slope").isNull(), F.col("last_amount").cast("double")).otherwise(trend)
    return F.greatest(estimate, F.lit(0.0)).cast("decimal(18,2)")


def stock_level_forecast(readings: DataFrame) -> DataFrame:
    """Next-day stock forecast per position from a linear trend of daily closes.

    Fits a least-squares line of closing amount against day number to all days
    that have a closing amount and extrapolates one day past the last close; never below zero. With a single day the
    forecast is that day's close. Per-position work runs on the daily summary,
    which is at most one row per position and day.
    """
    fit = _trend_fit(_daily_closes(readings))
    next_day = F.date_add("last_day", 1)
    return fit.select(
        "position_id",
        "last_day",
        "last_amount",
        next_day.alias("forecast_day"),
        _predict(next_day).alias("forecast_amount"),
        "days_used",
        F.coalesce(F.col("_slope"), F.lit(0.0)).alias("slope_per_day"),
    )


def stock_forecast_backtest(readings: DataFrame) -> DataFrame:
    """Held-out accuracy of the forecast: each position's last closing day predicted from the days before.

    Positions with a single closing day have no history and give no row.
    """
    closes = _daily_closes(readings)
    target = closes.groupBy("position_id").agg(F.max("day").alias("target_day"))
    history = closes.join(target, "position_id").where(F.col("day") < F.col("target_day")).drop("target_day")
    actual = closes.join(target, "position_id").where(F.col("day") == F.col("target_day")).select(
        "position_id", "target_day", F.col("closing_amount").alias("actual_amount")
    )
    predicted = _trend_fit(history).join(actual, "position_id")
    forecast = _predict(F.col("target_day"))
    return predicted.select(
        "position_id",
        "target_day",
        "actual_amount",
        forecast.alias("forecast_amount"),
        F.abs(forecast - F.col("actual_amount")).cast("decimal(18,2)").alias("abs_error"),
        "days_used",
    )


def merge_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert readings into a current-stock table keyed by position.

    A position's row is replaced by a reading with a greater event_time, or the
    same time and a greater amount (null lowest). Merging is idempotent and
    order-independent.
    """
    incoming = batch.where(
        F.col("position_id").isNotNull() & F.col("event_time").isNotNull()
    ).select("position_id", "amount", "event_time")
    return current_reading(current.select("position_id", "amount", "event_time").unionByName(incoming))


def position_reading_gaps(readings: DataFrame, longer_than: int = 86_400) -> DataFrame:
    """Readings that come more than ``longer_than`` seconds after the position's previous one.

    Times are first reduced to the earliest and latest in each stretch of
    ``longer_than`` seconds: a gap can only lie between two stretches, so a busy
    position brings one row per stretch to its task, not all its readings.
    """
    stretches = (
        _known(readings)
        .where(F.col("event_time").isNotNull())
        .groupBy("position_id", F.expr(f"event_time - pmod(event_time, {longer_than})").alias("stretch"))
        .agg(F.min("event_time").alias("event_time"), F.max("event_time").alias("latest"))
    )
    before = F.lag("latest").over(Window.partitionBy("position_id").orderBy("stretch"))
    return (
        stretches.withColumn("previous_event_time", before)
        .withColumn("gap_seconds", F.col("event_time") - F.col("previous_event_time"))
        .where(F.col("gap_seconds") > longer_than)
        .select("position_id", "previous_event_time", "event_time", "gap_seconds")
    )
