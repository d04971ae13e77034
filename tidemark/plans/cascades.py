"""Retweet cascade queries over the ``messages``, ``retweets``, ``user_dir`` and
``message_dir`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import cascades as C
from tidemark.operators import network as N
from tidemark.operators.sketches import approx_distinct, heavy_hitters
from tidemark.session import fresh_folder
from tidemark.sources.files import write_parquet
from tidemark.sources.tables import read_table, read_tables


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, retweets = read_tables(spark, tables_dir, "messages", "retweets")
    return C.retweet_counts(messages, retweets)


def first_wave_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, retweets = read_tables(spark, tables_dir, "messages", "retweets")
    return C.first_wave(messages, retweets)


FIRST_WAVE_SQL = """
SELECT m.user_id, r.subscriber_id, m.message_id
FROM messages m JOIN retweets r ON m.user_id = r.user_id AND m.message_id = r.message_id
"""


def second_wave_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, retweets = read_tables(spark, tables_dir, "messages", "retweets")
    return C.second_wave(C.first_wave(messages, retweets), retweets)


SECOND_WAVE_SQL = """
WITH f AS (
  SELECT m.user_id, r.subscriber_id, m.message_id
  FROM messages m JOIN retweets r ON m.user_id = r.user_id AND m.message_id = r.message_id)
SELECT f.user_id, f.subscriber_id AS via_id, r.subscriber_id, f.message_id
FROM f JOIN retweets r ON r.user_id = f.subscriber_id AND r.message_id = f.message_id
"""


def two_wave_retweets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, retweets = read_tables(spark, tables_dir, "messages", "retweets")
    return C.two_wave_retweets(messages, retweets)


TWO_WAVE_RETWEETS_SQL = """
WITH f AS (
  SELECT m.user_id, r.subscriber_id, m.message_id
  FROM messages m JOIN retweets r ON m.user_id = r.user_id AND m.message_id = r.message_id)
SELECT user_id, subscriber_id, message_id FROM f
UNION ALL
SELECT f.user_id, r.subscriber_id, f.message_id
FROM f JOIN retweets r ON r.user_id = f.subscriber_id AND r.message_id = f.message_id
"""

# Shared by the counting queries: the two-wave bag counted per (author, message).
_TWO_WAVE_COUNTS_CTE = """
f AS (
  SELECT m.user_id, r.subscriber_id, m.message_id
  FROM messages m JOIN retweets r ON m.user_id = r.user_id AND m.message_id = r.message_id),
w AS (
  SELECT user_id, subscriber_id, message_id FROM f
  UNION ALL
  SELECT f.user_id, r.subscriber_id, f.message_id
  FROM f JOIN retweets r ON r.user_id = f.subscriber_id AND r.message_id = f.message_id),
c AS (
  SELECT user_id, message_id, CAST(count(*) AS BIGINT) AS total_number_retweets
  FROM w GROUP BY user_id, message_id)
"""


def retweet_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir)


RETWEET_COUNTS_SQL = f"WITH {_TWO_WAVE_COUNTS_CTE} SELECT * FROM c"


def ranked_messages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    user_dir, message_dir = read_tables(spark, tables_dir, "user_dir", "message_dir")
    return C.ranked_messages(_counts(spark, tables_dir), user_dir, message_dir)


RANKED_MESSAGES_SQL = f"""
WITH {_TWO_WAVE_COUNTS_CTE}
SELECT c.user_id, u.first_name, u.last_name, c.message_id, d.text,
       CAST(c.total_number_retweets AS INTEGER) AS total_number_retweets
FROM c JOIN user_dir u ON u.user_id = c.user_id JOIN message_dir d ON d.message_id = c.message_id
ORDER BY total_number_retweets DESC
"""


def top_messages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.top_messages(ranked_messages_from_tables(spark, tables_dir), k=10)


TOP_MESSAGES_SQL = f"""
WITH {_TWO_WAVE_COUNTS_CTE}
SELECT c.user_id, u.first_name, u.last_name, c.message_id, d.text,
       CAST(c.total_number_retweets AS INTEGER) AS total_number_retweets
FROM c JOIN user_dir u ON u.user_id = c.user_id JOIN message_dir d ON d.message_id = c.message_id
ORDER BY total_number_retweets DESC, c.user_id NULLS FIRST, c.message_id NULLS FIRST,
         u.first_name NULLS FIRST, u.last_name NULLS FIRST, d.text NULLS FIRST
LIMIT 10
"""


def top_users_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    user_dir = read_table(spark, tables_dir, "user_dir")
    return C.top_users(_counts(spark, tables_dir), user_dir, k=10)


TOP_USERS_SQL = f"""
WITH {_TWO_WAVE_COUNTS_CTE},
a AS (SELECT user_id, CAST(sum(total_number_retweets) AS BIGINT) AS total FROM c GROUP BY user_id)
SELECT a.user_id, u.first_name, u.last_name, a.total AS total_number_retweets
FROM a JOIN user_dir u ON u.user_id = a.user_id
ORDER BY a.total DESC, a.user_id NULLS FIRST, u.first_name NULLS FIRST, u.last_name NULLS FIRST
LIMIT 10
"""


def wave_path_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, retweets = read_tables(spark, tables_dir, "messages", "retweets")
    return C.wave_paths(messages, retweets, max_depth=4)


WAVE_PATH_COUNTS_SQL = """
WITH RECURSIVE p(user_id, node, message_id, depth) AS (
  SELECT m.user_id, r.subscriber_id, m.message_id, 1
  FROM messages m JOIN retweets r ON m.user_id = r.user_id AND m.message_id = r.message_id
  UNION ALL
  SELECT p.user_id, r.subscriber_id, p.message_id, p.depth + 1
  FROM p JOIN retweets r ON r.user_id = p.node AND r.message_id = p.message_id
  WHERE p.depth < 4)
SELECT user_id, message_id, CAST(depth AS INTEGER) AS depth, CAST(count(*) AS BIGINT) AS paths
FROM p GROUP BY user_id, message_id, depth
"""


def third_wave_paths_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, retweets = read_tables(spark, tables_dir, "messages", "retweets")
    return C.third_wave_paths(messages, retweets)


THIRD_WAVE_PATHS_SQL = """
WITH f AS (
  SELECT m.user_id, r.subscriber_id, m.message_id
  FROM messages m JOIN retweets r ON m.user_id = r.user_id AND m.message_id = r.message_id),
s AS (
  SELECT f.user_id, r.subscriber_id, f.message_id
  FROM f JOIN retweets r ON r.user_id = f.subscriber_id AND r.message_id = f.message_id)
SELECT s.user_id, s.message_id, CAST(count(*) AS BIGINT) AS third_wave_paths
FROM s JOIN retweets r ON r.user_id = s.subscriber_id AND r.message_id = s.message_id
GROUP BY s.user_id, s.message_id
"""


def distinct_two_wave_reach_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, retweets = read_tables(spark, tables_dir, "messages", "retweets")
    counts = C.retweet_counts(messages, retweets)
    return C.distinct_two_wave_reach(messages, retweets, counts)


DISTINCT_TWO_WAVE_REACH_SQL = f"""
WITH {_TWO_WAVE_COUNTS_CTE},
d AS (SELECT user_id, message_id, count(DISTINCT subscriber_id) AS n FROM w GROUP BY user_id, message_id)
SELECT c.user_id, c.message_id, CAST(coalesce(d.n, 0) AS BIGINT) AS distinct_retweeters,
       c.total_number_retweets AS paths
FROM c LEFT JOIN d ON d.user_id = c.user_id AND d.message_id = c.message_id
"""


def named_ranked_users_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    user_dir, message_dir = read_tables(spark, tables_dir, "user_dir", "message_dir")
    return C.named_ranked_users(_counts(spark, tables_dir), user_dir, message_dir)


NAMED_RANKED_USERS_SQL = f"""
WITH {_TWO_WAVE_COUNTS_CTE},
n AS (
  SELECT user_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY trim(first_name) ASC NULLS LAST, trim(last_name) ASC NULLS LAST) AS rn
  FROM user_dir),
t AS (SELECT message_id, min(text) AS text FROM message_dir GROUP BY message_id)
SELECT c.user_id, n.first_name, n.last_name, c.message_id, t.text, c.total_number_retweets
FROM c JOIN t ON t.message_id = c.message_id
LEFT JOIN n ON n.user_id = c.user_id AND n.rn = 1
"""


def author_message_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, retweets = read_tables(spark, tables_dir, "messages", "retweets")
    return C.author_message_counts(messages, C.retweet_counts(messages, retweets))


AUTHOR_MESSAGE_COUNTS_SQL = f"""
WITH {_TWO_WAVE_COUNTS_CTE},
p AS (SELECT user_id, count(DISTINCT message_id) AS messages FROM messages
      WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (SELECT user_id, sum(total_number_retweets) AS t, count(*) AS n FROM c GROUP BY user_id)
SELECT p.user_id, CAST(p.messages AS BIGINT) AS messages,
       CAST(coalesce(s.t, 0) AS BIGINT) AS two_wave_total,
       CAST(coalesce(s.n, 0) AS BIGINT) AS retweeted_messages
FROM p LEFT JOIN s ON s.user_id = p.user_id
"""


def cascade_reach_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, retweets = read_tables(spark, tables_dir, "messages", "retweets")
    return C.cascade_reach(messages, retweets)


# Every user reachable from each author, at the fewest retweets that lead there.
_REACHED_CTE = """
WITH RECURSIVE e AS (
  SELECT DISTINCT user_id, subscriber_id, message_id FROM retweets
  WHERE user_id IS NOT NULL AND subscriber_id IS NOT NULL AND message_id IS NOT NULL),
roots AS (SELECT DISTINCT user_id, message_id FROM messages
          WHERE user_id IS NOT NULL AND message_id IS NOT NULL),
bfs(user_id, message_id, node, depth) USING KEY (user_id, message_id, node) AS (
  SELECT user_id, message_id, user_id, 0 FROM roots
  UNION
  SELECT b.user_id, b.message_id, e.subscriber_id, b.depth + 1
  FROM bfs b JOIN e ON e.user_id = b.node AND e.message_id = b.message_id
  LEFT JOIN recurring.bfs v ON v.user_id = b.user_id AND v.message_id = b.message_id
       AND v.node = e.subscriber_id
  WHERE v.node IS NULL)
"""

CASCADE_REACH_SQL = _REACHED_CTE + """
SELECT user_id, message_id, CAST(count(*) AS BIGINT) AS reached, CAST(max(depth) AS INTEGER) AS max_depth
FROM bfs WHERE node <> user_id GROUP BY user_id, message_id
"""


def deep_ranked_messages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = read_tables(spark, tables_dir, "messages", "retweets", "user_dir", "message_dir")
    return C.deep_ranked_messages(*tables)


DEEP_RANKED_MESSAGES_SQL = _REACHED_CTE + """
SELECT c.user_id, u.first_name, u.last_name, c.message_id, d.text, c.total_number_retweets
FROM (SELECT b.user_id, b.message_id, CAST(count(*) AS BIGINT) AS total_number_retweets
      FROM bfs b JOIN retweets r ON r.user_id = b.node AND r.message_id = b.message_id
      GROUP BY b.user_id, b.message_id) c
JOIN user_dir u ON u.user_id = c.user_id JOIN message_dir d ON d.message_id = c.message_id
ORDER BY total_number_retweets DESC
"""


def cascade_depth_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, retweets = read_tables(spark, tables_dir, "messages", "retweets")
    return C.cascade_depth_profile(messages, retweets)


CASCADE_DEPTH_PROFILE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT user_id, subscriber_id, message_id FROM retweets
  WHERE user_id IS NOT NULL AND subscriber_id IS NOT NULL AND message_id IS NOT NULL),
roots AS (SELECT DISTINCT user_id, message_id FROM messages
          WHERE user_id IS NOT NULL AND message_id IS NOT NULL),
bfs(user_id, message_id, node, depth) USING KEY (user_id, message_id, node) AS (
  SELECT user_id, message_id, user_id, 0 FROM roots
  UNION
  SELECT b.user_id, b.message_id, e.subscriber_id, b.depth + 1
  FROM bfs b JOIN e ON e.user_id = b.node AND e.message_id = b.message_id
  LEFT JOIN recurring.bfs v ON v.user_id = b.user_id AND v.message_id = b.message_id
       AND v.node = e.subscriber_id
  WHERE v.node IS NULL)
SELECT user_id, message_id, CAST(depth AS INTEGER) AS depth, CAST(count(*) AS BIGINT) AS new_users
FROM bfs WHERE depth > 0 GROUP BY user_id, message_id, depth
"""


def user_retweet_activity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.user_retweet_activity(read_table(spark, tables_dir, "retweets"))


USER_RETWEET_ACTIVITY_SQL = """
WITH ids AS (SELECT user_id AS id FROM retweets WHERE user_id IS NOT NULL
             UNION SELECT subscriber_id FROM retweets WHERE subscriber_id IS NOT NULL),
made AS (SELECT subscriber_id AS id, count(*) AS n, count(DISTINCT message_id) AS msgs
         FROM retweets WHERE subscriber_id IS NOT NULL GROUP BY subscriber_id),
got AS (SELECT user_id AS id, count(*) AS n FROM retweets WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT ids.id AS user_id, CAST(coalesce(made.n, 0) AS BIGINT) AS retweets_made,
       CAST(coalesce(got.n, 0) AS BIGINT) AS times_retweeted,
       CAST(coalesce(made.msgs, 0) AS BIGINT) AS messages_retweeted
FROM ids LEFT JOIN made ON made.id = ids.id LEFT JOIN got ON got.id = ids.id
"""


def self_retweets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.self_retweets(read_table(spark, tables_dir, "retweets"))


SELF_RETWEETS_SQL = """
SELECT user_id, message_id, CAST(count(*) AS BIGINT) AS occurrences
FROM retweets WHERE user_id IS NOT NULL AND user_id = subscriber_id
GROUP BY user_id, message_id
"""


def messages_without_retweets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, retweets = read_tables(spark, tables_dir, "messages", "retweets")
    return C.messages_without_retweets(messages, retweets)


MESSAGES_WITHOUT_RETWEETS_SQL = """
SELECT DISTINCT m.user_id, m.message_id,
       CAST((SELECT count(*) FROM retweets o WHERE o.message_id = m.message_id) AS BIGINT) AS other_retweets
FROM messages m
WHERE m.user_id IS NOT NULL AND m.message_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM retweets r WHERE r.user_id = m.user_id AND r.message_id = m.message_id)
"""


def dangling_retweets_from_tables(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """The quarantined rows, read back from the table of their own that they are written to."""
    messages, retweets = read_tables(spark, tables_dir, "messages", "retweets")
    target = quarantine_dir or fresh_folder(spark, "quarantine-dangling-retweets")
    write_parquet(C.dangling_retweets(messages, retweets), target)
    return spark.read.parquet(target)


DANGLING_RETWEETS_SQL = """
SELECT r.user_id, r.subscriber_id, r.message_id,
       CASE WHEN r.message_id IS NULL THEN 'null_message' ELSE 'unknown_message' END AS reason
FROM retweets r
WHERE r.message_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM messages m WHERE m.message_id = r.message_id)
"""


def approx_distinct_retweeters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    retweets = read_table(spark, tables_dir, "retweets")
    return approx_distinct(retweets, "message_id", "subscriber_id", name="distinct_retweeters")


def approx_top_retweeted_messages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitters(read_table(spark, tables_dir, "retweets"), "message_id")


def user_influence_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.user_influence(read_table(spark, tables_dir, "retweets"))


def mutual_retweet_circles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.retweet_circles(read_table(spark, tables_dir, "retweets"))
