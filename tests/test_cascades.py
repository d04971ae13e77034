"""Retweet cascades: golden cascades, edge cases of path counting, and laws."""

from collections import Counter, defaultdict, deque

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators import cascades as C
from tidemark.schemas import MESSAGE_DIR, MESSAGES, RETWEETS, USER_DIR

USERS = [(1, "Robert", "Smith"), (2, "John", "Johnson"), (3, "Alex", "Jones"),
         (4, "Jolyne", "Jones"), (5, "Joseph", "Joestar")]
POSTS = [(1, 11), (2, 12), (3, 13), (1, 14), (3, 15)]
TEXTS = [(11, "First user1 tweet"), (12, "First user2 tweet"), (13, "First user3 tweet"),
         (14, "Second user1 tweet"), (15, "Second user3 tweet")]


def edges(spec):
    """'11: 1>2 1>3' -> retweet rows (user, subscriber, message)."""
    rows = []
    for part in spec.split(";"):
        msg, arrows = part.split(":")
        for arrow in arrows.split():
            a, b = arrow.split(">")
            rows.append((int(a), None if b == "null" else int(b), int(msg)))
    return rows


def ranked(spark, retweet_rows, posts=POSTS):
    messages = spark.createDataFrame(posts, MESSAGES)
    retweets = spark.createDataFrame(retweet_rows, RETWEETS)
    counts = C.retweet_counts(messages, retweets)
    return C.ranked_messages(
        counts, spark.createDataFrame(USERS, USER_DIR), spark.createDataFrame(TEXTS, MESSAGE_DIR)
    )


GOLDENS = [
    ("11: 1>2 1>3 2>4 2>5", [(1, 11, 4)]),
    ("11: 1>2 2>3 3>4 4>5", [(1, 11, 2)]),
    ("11: 1>2 2>3 2>4; 14: 1>2 1>3 3>4 3>5", [(1, 11, 3), (1, 14, 4)]),
    ("11: 1>2 2>3 3>4; 14: 1>2 2>3 3>4 4>5; 13: 3>1 3>2 2>4 4>5; 15: 3>5 5>4 4>2",
     [(1, 11, 2), (1, 14, 2), (3, 13, 3), (3, 15, 2)]),
    ("11: 1>2 1>3 2>4 4>5; 14: 1>2; 15: 3>1 1>2 1>4 1>5", [(3, 15, 4), (1, 11, 3), (1, 14, 1)]),
    # Edge cases of path counting: duplicate edge, diamond, cycle, self-retweet, null subscriber.
    ("11: 1>2 1>2 2>3", [(1, 11, 4)]),
    ("11: 1>2 1>3 2>4 3>4", [(1, 11, 4)]),
    ("11: 1>2 2>1", [(1, 11, 2)]),
    ("11: 1>1 1>2", [(1, 11, 4)]),
    ("11: 1>null", [(1, 11, 1)]),
    ("11: 2>3", []),
]


@pytest.mark.parametrize("spec, expected", GOLDENS)
def test_golden_counts(spark, spec, expected):
    got = [(r.user_id, r.message_id, r.total_number_retweets) for r in ranked(spark, edges(spec)).collect()]
    assert sorted(got) == sorted(expected)
    assert [g[2] for g in got] == sorted((g[2] for g in got), reverse=True)


def test_ranked_columns_and_types(spark):
    df = ranked(spark, edges("11: 1>2"))
    assert df.columns == ["user_id", "first_name", "last_name", "message_id", "text", "total_number_retweets"]
    assert dict(df.dtypes)["total_number_retweets"] == "int"
    assert df.collect()[0].first_name == "Robert"


def test_repeated_message_rows_multiply(spark):
    df = ranked(spark, edges("11: 1>2 2>3"), posts=POSTS + [(1, 11)])
    assert [(r.message_id, r.total_number_retweets) for r in df.collect()] == [(11, 4)]


def test_missing_directory_rows_drop_messages(spark):
    messages = spark.createDataFrame([(1, 11), (9, 19)], MESSAGES)
    retweets = spark.createDataFrame(edges("11: 1>2; 19: 9>2"), RETWEETS)
    out = C.ranked_messages(
        C.retweet_counts(messages, retweets),
        spark.createDataFrame(USERS, USER_DIR),
        spark.createDataFrame(TEXTS, MESSAGE_DIR),
    ).collect()
    assert [(r.user_id, r.message_id) for r in out] == [(1, 11)]


def brute_paths(posts, rows, depth):
    """Path counts per (author, message) and depth by explicit enumeration."""
    out = Counter()
    for author, msg in posts:
        if author is None or msg is None:
            continue
        frontier = [r for r in rows if r[0] == author and r[2] == msg]
        for d in range(1, depth + 1):
            for _ in frontier:
                out[(author, msg, d)] += 1
            frontier = [r for f in frontier for r in rows
                        if f[1] is not None and r[0] == f[1] and r[2] == msg]
    return out


small_ids = st.one_of(st.none(), st.integers(1, 4))
edge_rows = st.lists(st.tuples(small_ids, small_ids, st.sampled_from([11, 12, None])), max_size=12)
post_rows = st.lists(st.tuples(small_ids, st.sampled_from([11, 12, None])), max_size=4)


@settings(max_examples=8, deadline=None)
@given(posts=post_rows, rows=edge_rows)
def test_wave_paths_match_enumeration(spark, posts, rows):
    messages = spark.createDataFrame(posts, MESSAGES)
    retweets = spark.createDataFrame(rows, RETWEETS)
    got = {(r.user_id, r.message_id, r.depth): r.paths
           for r in C.wave_paths(messages, retweets, 3).collect()}
    assert got == dict(brute_paths(posts, rows, 3))
    counts = {(r.user_id, r.message_id): r.total_number_retweets
              for r in C.retweet_counts(messages, retweets).collect()}
    two = Counter()
    for (a, m, d), n in got.items():
        if d <= 2:
            two[(a, m)] += n
    assert counts == dict(two)
    listed = Counter((r.user_id, r.message_id) for r in C.two_wave_retweets(messages, retweets).collect())
    assert counts == dict(listed)


def brute_reach(posts, rows):
    graph = defaultdict(set)
    for u, s, m in rows:
        if None not in (u, s, m):
            graph[(u, m)].add(s)
    out = {}
    for a, m in {p for p in posts if None not in p}:
        depth = {a: 0}
        queue = deque([a])
        while queue:
            u = queue.popleft()
            for s in graph[(u, m)]:
                if s not in depth:
                    depth[s] = depth[u] + 1
                    queue.append(s)
        others = [d for n, d in depth.items() if n != a]
        if others:
            out[(a, m)] = (len(others), max(others))
    return out


@settings(max_examples=6, deadline=None)
@given(posts=post_rows, rows=edge_rows)
def test_cascade_reach_matches_bfs(spark, posts, rows):
    messages = spark.createDataFrame(posts, MESSAGES)
    retweets = spark.createDataFrame(rows, RETWEETS)
    got = {(r.user_id, r.message_id): (r.reached, r.max_depth)
           for r in C.cascade_reach(messages, retweets).collect()}
    assert got == brute_reach(posts, rows)


def test_cascade_reach_long_chain(spark):
    chain = [(i, i + 1, 11) for i in range(1, 9)] + [(9, 1, 11)]
    messages = spark.createDataFrame([(1, 11)], MESSAGES)
    got = C.cascade_reach(messages, spark.createDataFrame(chain, RETWEETS)).collect()
    assert [(r.reached, r.max_depth) for r in got] == [(8, 8)]


def test_distinct_reach_counts_people(spark):
    messages = spark.createDataFrame([(1, 11)], MESSAGES)
    retweets = spark.createDataFrame(edges("11: 1>2 1>2 2>3 1>3 1>null"), RETWEETS)
    counts = C.retweet_counts(messages, retweets)
    row = C.distinct_two_wave_reach(messages, retweets, counts).collect()[0]
    assert (row.distinct_retweeters, row.paths) == (2, 6)


def test_top_messages_limit_after_lookup(spark):
    posts = [(1, m) for m in range(20, 35)] + [(9, 99)]
    rows = [(9, 2, 99)] * 50 + [(1, 2, m) for m in range(20, 35)]
    users = spark.createDataFrame([(1, "A", "B")], USER_DIR)
    texts = spark.createDataFrame([(m, f"t{m}") for m in range(20, 35)] + [(99, "x")], MESSAGE_DIR)
    counts = C.retweet_counts(spark.createDataFrame(posts, MESSAGES), spark.createDataFrame(rows, RETWEETS))
    top = C.top_messages(C.ranked_messages(counts, users, texts), k=10).collect()
    assert [r.message_id for r in top] == list(range(20, 30))


def test_named_ranked_users_normalises(spark):
    # Made-up directory rows: one author listed twice with padded and cased names.
    users = spark.createDataFrame([(1, "  bob ", "Smith"), (1, "Ann", None), (1, None, "Z")], USER_DIR)
    messages = spark.createDataFrame([(1, 11), (2, 12)], MESSAGES)
    retweets = spark.createDataFrame(edges("11: 1>2; 12: 2>3"), RETWEETS)
    texts = spark.createDataFrame([(11, "b"), (11, "a"), (11, None), (12, None)], MESSAGE_DIR)
    got = {(r.user_id, r.first_name, r.last_name, r.text)
           for r in C.named_ranked_users(C.retweet_counts(messages, retweets), users, texts).collect()}
    assert got == {(1, "Ann", None, "a"), (2, None, None, None)}


def test_user_activity_and_self_retweets(spark):
    retweets = spark.createDataFrame(edges("11: 1>2 1>2 2>2; 12: 2>1") + [(None, 5, 11)], RETWEETS)
    act = {r.user_id: (r.retweets_made, r.times_retweeted, r.messages_retweeted)
           for r in C.user_retweet_activity(retweets).collect()}
    assert act == {1: (1, 2, 1), 2: (3, 2, 1), 5: (1, 0, 1)}
    assert [(r.user_id, r.message_id, r.occurrences) for r in C.self_retweets(retweets).collect()] == [(2, 11, 1)]


def test_dangling_and_unretweeted(spark):
    messages = spark.createDataFrame([(1, 11), (2, 12)], MESSAGES)
    retweets = spark.createDataFrame([(1, 2, 11), (3, 4, 12), (3, 4, 12), (1, 2, None), (5, 6, 77)], RETWEETS)
    dangling = sorted((r.message_id or 0, r.reason) for r in C.dangling_retweets(messages, retweets).collect())
    assert dangling == [(0, "null_message"), (77, "unknown_message")]
    quiet = [(r.user_id, r.message_id, r.other_retweets) for r in C.messages_without_retweets(messages, retweets).collect()]
    assert quiet == [(2, 12, 2)]


def test_counts_plan_has_no_cross_product(spark, small_dir):
    from tidemark.plans.cascades import ranked_messages_from_tables

    plan = ranked_messages_from_tables(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_viral_message_join_can_be_split(spark, workdir):
    from pyspark.sql import functions as F

    # One message holds a third of the retweet rows, spread over several input files.
    rows = spark.range(30_000).select(
        (F.col("id") % 97).alias("user_id"),
        F.col("id").alias("subscriber_id"),
        F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id")).alias("message_id"),
    )
    rows.repartition(8).write.parquet(f"{workdir}/r")
    spark.range(0, 30_000, 2).select(F.lit(1).cast("bigint").alias("user_id"), F.col("id").alias("message_id")) \
        .repartition(8).write.parquet(f"{workdir}/m")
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
        df = C.dangling_retweets(spark.read.parquet(f"{workdir}/m"), spark.read.parquet(f"{workdir}/r"))
        df.collect()
        assert "SortMergeJoin(skew=true)" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_deep_ranking_counts_each_row_once(spark):
    # Made-up cascade with a cycle, a repeated row and a null subscriber.
    messages = spark.createDataFrame([(1, 11), (1, 11)], "user_id long, message_id long")
    retweets = spark.createDataFrame(
        [(1, 2, 11), (1, 2, 11), (1, 3, 11), (2, 4, 11), (3, 4, 11), (4, 1, 11), (4, None, 11), (8, 9, 11)],
        "user_id long, subscriber_id long, message_id long",
    )
    users = spark.createDataFrame([(1, "A", "B")], "user_id long, first_name string, last_name string")
    texts = spark.createDataFrame([(11, "t")], "message_id long, text string")
    assert [tuple(r) for r in C.deep_ranked_messages(messages, retweets, users, texts).collect()] == [(1, "A", "B", 11, "t", 7)]
    assert C.deep_ranked_messages(messages, retweets, users, texts, max_wave=1).first().total_number_retweets == 3
