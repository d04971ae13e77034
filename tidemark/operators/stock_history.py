"""Stock over time: what stood where at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_day
from tidemark.session import cut_lineage

# Earlier than every real epoch-second time.
_FIRST = -(2**62)


def warehouse_daily_stock(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Positions and total stock of each warehouse at the end of every day that has readings.

    A position's stock is its greatest amount at its latest reading time so far and stays until
    the next reading; its warehouse is that of its latest registration so far, one without a time
    being the earliest. It counts once it has both. Warehouse codes are trimmed and in upper
    case; null is a warehouse of its own.

    Readings and registrations are first reduced to one a position and day. On days when a
    position's stock or warehouse changes, it leaves the old total and joins the new one, so
    totals are running sums of changes and no position is repeated for the days between.
    """
    days = cut_lineage(readings.where("event_time IS NOT NULL").select(utc_day(F.col("event_time")).alias("day")).distinct(), "days")
    first, last = (days.agg(bound("day").alias("day")).scalar() for bound in (F.min, F.max))
    stock = (
        readings.where("position_id IS NOT NULL AND event_time IS NOT NULL")
        .groupBy("position_id", utc_day(F.col("event_time")).alias("day"))
        .agg(F.struct(F.max(F.struct("event_time", "amount"))["amount"].alias("amount")).alias("stock"))
    )
    time = F.coalesce("event_time", F.lit(_FIRST))
    latest = F.min(F.struct((-time).alias("k"), "warehouse", "product"))["warehouse"]
    places = (
        positions.where("position_id IS NOT NULL")
        .groupBy("position_id", F.greatest(utc_day(F.col("event_time")), first).alias("day"))
        .agg(F.struct(F.upper(F.trim(latest)).alias("warehouse")).alias("place"))
    )
    so_far = Window.partitionBy("position_id").orderBy("day")
    counted = F.when(
        F.col("place").isNotNull() & F.col("stock.amount").isNotNull(),
        F.struct(F.col("place.warehouse").alias("warehouse"), F.col("stock.amount").alias("amount")),
    )
    states = (
        stock.join(places, ["position_id", "day"], "full")
        .withColumns({name: F.last(name, ignorenulls=True).over(so_far) for name in ("stock", "place")})
        .withColumn("now", counted)
        .withColumn("before", F.lag("now").over(so_far))
    )
    moves = states.where(F.col("day") <= last).select(
        "day", F.inline(F.array(*[F.struct(F.col(state).alias("state"), F.lit(sign).alias("sign")) for state, sign in (("now", 1), ("before", -1))]))
    ).where("state IS NOT NULL")
    changes = moves.groupBy("state.warehouse", "day").agg(
        F.sum("sign").alias("positions"), F.sum(F.col("state.amount") * F.col("sign")).alias("total_amount")
    )
    running = Window.partitionBy("warehouse").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(running), 1), last)
    totals = changes.select(
        "warehouse", "day", until.alias("until"), *[F.sum(name).over(running).alias(name) for name in ("positions", "total_amount")]
    ).where("positions > 0")
    return (
        totals.withColumn("day", F.explode(F.sequence("day", "until")))
        .join(days, "day", "left_semi")
        .select("day", "warehouse", "positions", F.col("total_amount").cast("decimal(28,2)").alias("total_amount"))
    )


def _running_totals(readings: DataFrame) -> DataFrame:
    """For each reading time of a position: number, sum and sum of squares of the amounts before it.

    Amounts are in cents, so all sums are exact. They run over days first and then within each
    day, so the readings of a busy position are never in one window together.
    """
    cents = (F.col("amount") * 100).cast("decimal(18,0)")
    whole = "decimal(38,0)"
    names = ["n", "s", "q"]
    points = readings.dropna().distinct().groupBy("position_id", F.col("event_time").alias("t")).agg(
        F.count(F.lit(1)).cast(whole).alias("n"), F.sum(cents).cast(whole).alias("s"), F.sum((cents * cents).cast(whole)).cast(whole).alias("q")
    )
    points = cut_lineage(points.withColumn("day", utc_day(F.col("t"))), "points")
    days = points.groupBy("position_id", "day").agg(*[F.sum(name).cast(whole).alias(name) for name in names])

    def before(name: str, keys: list[str], order: str) -> F.Column:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(name).over(window), F.lit(0)).cast(whole)

    earlier = cut_lineage(days.select("position_id", "day", *[before(name, ["position_id"], "day").alias(f"{name}_day") for name in names]), "days")
    within = points.select("position_id", "day", "t", *[before(name, ["position_id", "day"], "t").alias(f"{name}_here") for name in names])
    return within.join(earlier, ["position_id", "day"]).select(
        "position_id", "t", *[(F.col(f"{name}_day") + F.col(f"{name}_here")).cast(whole).alias(name) for name in names])


def stock_level_shifts(readings: DataFrame, strictness: float = 3.0) -> DataFrame:
    """Times at which a position's stock level moved lastingly, with the mean level on either side.

    A stretch of readings is divided where the squared differences from the mean amounts of both
    parts are smallest together. The division counts if it takes off at least the share
    ``strictness * ln(n) / n`` of the stretch's own, n being its readings; both parts are then
    divided likewise. Repeated rows and rows with nulls are left out.

    All stretches of all positions are searched at once. What a division gains follows from
    running totals, which are worked out once, so each round is one aggregate over the stretches
    that were divided in the last.
    """
    points = cut_lineage(_running_totals(readings), "running-totals")
    whole = "decimal(38,0)"
    cents = (F.col("amount") * 100).cast("decimal(18,0)")
    totals = readings.dropna().distinct().groupBy("position_id").agg(
        F.count(F.lit(1)).cast(whole).alias("n1"), F.sum(cents).cast(whole).alias("s1"), F.sum((cents * cents).cast(whole)).cast(whole).alias("q1"))
    zero = F.lit(0).cast(whole)
    stretches = cut_lineage(
        totals.select("position_id", F.lit(None).cast("bigint").alias("start"), *[zero.alias(f"{name}0") for name in "nsq"], "n1", "s1", "q1"), "stretches")
    open_points = points.withColumn("start", F.lit(None).cast("bigint"))
    same = ["position_id", "start"]
    done = []
    while True:
        joined = open_points.alias("p").join(
            stretches.withColumnRenamed("start", "begin").alias("x"),
            (F.col("p.position_id") == F.col("x.position_id")) & F.col("start").eqNullSafe(F.col("begin"))).where("n > n0")
        n, left, right = "(n1 - n0)", "(n - n0)", "(n1 - n)"
        apart = f"cast(cast((s - s0) * {n} AS {whole}) - cast((s1 - s0) * {left} AS {whole}) AS double)"
        gain = F.expr(f"{apart} * {apart} / (cast({left} AS double) * cast({right} AS double))")
        best = joined.groupBy(F.col("x.position_id").alias("position_id"), F.col("begin")).agg(
            F.max(F.struct(gain.alias("gain"), (-F.col("t")).alias("t"), "n", "s", "q")).alias("best"))
        deviation = F.expr(f"cast(cast({n} * (q1 - q0) AS {whole}) - cast((s1 - s0) * (s1 - s0) AS {whole}) AS double)")
        share = F.expr(f"{strictness}D * ln(cast({n} AS double)) / cast({n} AS double)")
        judged = cut_lineage(
            stretches.alias("x").join(best.alias("b"), (F.col("x.position_id") == F.col("b.position_id")) & F.col("start").eqNullSafe(F.col("begin")), "left")
            .select("x.*", "best", F.coalesce((deviation > 0) & (F.col("best.gain") >= share * deviation), F.lit(False)).alias("divided")),
            "stretches")
        done.append(judged.where("NOT divided").select("position_id", "start", ((F.col("s1") - F.col("s0")).cast("double") / (F.col("n1") - F.col("n0")).cast("double") / 100).alias("mean")))
        cuts = judged.where("divided").withColumn("cut", -F.col("best.t"))
        if cuts.isEmpty():
            break
        lower = cuts.select(*same, "n0", "s0", "q0", *[F.col(f"best.{name}").alias(f"{name}1") for name in "nsq"])
        upper = cuts.select("position_id", F.col("cut").alias("start"), *[F.col(f"best.{name}").alias(f"{name}0") for name in "nsq"], "n1", "s1", "q1")
        stretches = cut_lineage(lower.unionByName(upper), "stretches")
        places = cuts.select(F.col("position_id").alias("_id"), F.col("start").alias("begin"), "cut")
        open_points = cut_lineage(
            open_points.join(places, (F.col("position_id") == F.col("_id")) & F.col("start").eqNullSafe(F.col("begin")))
            .select("position_id", "t", "n", "s", "q", F.when(F.col("t") >= F.col("cut"), F.col("cut")).otherwise(F.col("start")).alias("start")),
            "points")
    levels = done[0]
    for more in done[1:]:
        levels = levels.unionByName(more)
    before = F.lag("mean").over(Window.partitionBy("position_id").orderBy(F.col("start").asc_nulls_first()))
    return levels.withColumn("mean_before", before).where("start IS NOT NULL").select(
        "position_id", F.col("start").alias("shift_time"), "mean_before", F.col("mean").alias("mean_after"))
