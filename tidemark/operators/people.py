"""Friend counts of people by age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def avg_friends_by_age(people: DataFrame) -> DataFrame:
    """Mean friend count per age (null age its own group), unrounded."""
    return people.groupBy("age").agg(F.avg("friends").alias("avg_friends"))


def friends_stats_by_age(people: DataFrame) -> DataFrame:
    """People, distinct ids, fewest, most and mean friends per age."""
    return people.groupBy("age").agg(
        F.count(F.lit(1)).alias("people"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("friends").alias("min_friends"),
        F.max("friends").alias("max_friends"),
        F.avg("friends").alias("avg_friends"),
    )


def friends_by_age_bracket(people: DataFrame, width: int = 10) -> DataFrame:
    """People and mean friends per age bracket (age rounded down to ``width``)."""
    bracket = (F.floor(F.col("age") / width) * width).cast("int")
    return people.groupBy(bracket.alias("bracket")).agg(
        F.count(F.lit(1)).alias("people"),
        F.avg("friends").alias("avg_friends"),
    )


def friends_by_age_regression(people: DataFrame) -> DataFrame:
    """Least-squares line friends = intercept + slope * age, in one aggregation.

    Uses population covariance and variance, so no row leaves its task except
    a few partial sums. If every age is equal the slope is 0 and the intercept
    the mean; r2 is null when friends do not vary.
    """
    x = F.col("age").cast("double")
    y = F.col("friends").cast("double")
    fit = (
        people.where(F.col("age").isNotNull() & F.col("friends").isNotNull())
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(x).alias("mx"),
            F.avg(y).alias("my"),
            F.covar_pop(x, y).alias("cxy"),
            F.var_pop(x).alias("vx"),
            F.var_pop(y).alias("vy"),
        )
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    r2 = F.when(
        F.col("vy") > 0,
        F.when(F.col("vx") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
        .otherwise(F.lit(0.0)),
    )
    return fit.select(
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        "rows",
        r2.alias("r2"),
    )
