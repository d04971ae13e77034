"""Friend-count queries over the ``people`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import people as P
from tidemark.sources.tables import read_table


def avg_friends_by_age_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.avg_friends_by_age(read_table(spark, tables_dir, "people"))


AVG_FRIENDS_BY_AGE_SQL = "SELECT age, avg(friends) AS avg_friends FROM people GROUP BY age"


def friends_stats_by_age_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.friends_stats_by_age(read_table(spark, tables_dir, "people"))


FRIENDS_STATS_BY_AGE_SQL = """
SELECT age, CAST(count(*) AS BIGINT) AS people, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
       min(friends) AS min_friends, max(friends) AS max_friends, avg(friends) AS avg_friends
FROM people GROUP BY age
"""


def friends_by_age_bracket_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.friends_by_age_bracket(read_table(spark, tables_dir, "people"))


FRIENDS_BY_AGE_BRACKET_SQL = """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS bracket, CAST(count(*) AS BIGINT) AS people,
       avg(friends) AS avg_friends
FROM people GROUP BY 1
"""


def friends_by_age_regression_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.friends_by_age_regression(read_table(spark, tables_dir, "people"))


FRIENDS_BY_AGE_REGRESSION_SQL = """
WITH t AS (SELECT CAST(age AS DOUBLE) AS x, CAST(friends AS DOUBLE) AS y FROM people
           WHERE age IS NOT NULL AND friends IS NOT NULL),
s AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, covar_pop(y, x) AS cxy,
             var_pop(x) AS vx, var_pop(y) AS vy FROM t)
SELECT my - (CASE WHEN vx > 0 THEN cxy / vx ELSE 0 END) * mx AS intercept,
       CASE WHEN vx > 0 THEN cxy / vx ELSE 0 END AS slope,
       CAST(n AS BIGINT) AS rows,
       CASE WHEN vy > 0 THEN (CASE WHEN vx > 0 THEN cxy * cxy / (vx * vy) ELSE 0 END) END AS r2
FROM s
"""
