"""Graph degrees, components, and the bounded-memory sketches."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators import graph as G
from tidemark.operators.sketches import approx_distinct, heavy_hitters
from tidemark.schemas import ADJACENCY, NODE_NAMES, RETWEETS


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], ADJACENCY)


# Made-up adjacency text: a node over two lines, a repeated neighbour, an id-only
# line, a trailing space, a doubled space, a comment and an empty line.
TEXT = ["1 2 3", "1 4", "2 1 1", "3", "4 1 ", "5  1", "# comment", "", " 6 1"]


def test_degrees_count_tokens(spark):
    got = {r.id: r.connections for r in G.node_degrees(lines(spark, TEXT)).collect()}
    assert got == {1: 3, 2: 2, 3: 0, 4: 2, 5: 2}
    tight = {r.id: r.connections for r in G.node_degrees(lines(spark, TEXT), skip_empty_tokens=True).collect()}
    assert tight == {1: 3, 2: 2, 3: 0, 4: 1, 5: 1}


def test_edges_keep_digit_tokens(spark):
    got = {(r.id, r.neighbour): r.occurrences for r in G.adjacency_edges(lines(spark, TEXT)).collect()}
    assert got == {(1, 2): 1, (1, 3): 1, (1, 4): 1, (2, 1): 2, (4, 1): 1, (5, 1): 1}
    distinct = {r.id: r.neighbours for r in G.distinct_neighbour_degrees(lines(spark, TEXT + ["3 3"])).collect()}
    assert distinct == {1: 3, 2: 1, 3: 0, 4: 1, 5: 1}
    asym = sorted(map(tuple, G.asymmetric_edges(G.adjacency_edges(lines(spark, TEXT))).collect()))
    assert asym == [(1, 3), (5, 1)]


def test_least_connected_limits_before_names(spark):
    names = spark.createDataFrame([(1, "One"), (2, "Two"), (4, "Four"), (4, "Four again")], NODE_NAMES)
    degrees = G.node_degrees(lines(spark, ["1 2 3", "1 4", "2 1 1", "3", "4 1 "]))
    got = [tuple(r) for r in G.least_connected(degrees, names, k=2).collect()]
    assert got == [(2, "Two", 2)]
    top = [tuple(r) for r in G.most_connected(degrees, names, k=2).collect()]
    assert top == [(1, "One", 3), (2, "Two", 2)]
    assert [tuple(r) for r in G.min_degree_nodes(degrees, names).collect()] == []
    names3 = spark.createDataFrame([(3, "Three")], NODE_NAMES)
    assert [tuple(r) for r in G.min_degree_nodes(degrees, names3).collect()] == [(3, "Three", 0)]


def test_unnamed_nodes(spark):
    names = spark.createDataFrame([(1, "One"), (2, "Two")], NODE_NAMES)
    got = sorted(map(tuple, G.unnamed_nodes(lines(spark, TEXT), names).collect()))
    assert got == [(3, 1, 1), (4, 1, 1), (5, 1, 0)]


def brute_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 30)), max_size=40))
def test_components_match_union_find(spark, pairs):
    edges = spark.createDataFrame(pairs or [(1, 1)], "id bigint, neighbour bigint")
    nodes = {n for p in (pairs or [(1, 1)]) for n in p}
    got = {r.id: r.component for r in G.connected_components(edges, spark.createDataFrame([(n,) for n in nodes], "id bigint")).collect()}
    assert got == brute_components(pairs or [(1, 1)], nodes)


def test_components_long_chain(spark):
    pairs = [(i + 1, i) for i in range(1, 60)]
    edges = spark.createDataFrame(pairs, "id bigint, neighbour bigint")
    nodes = spark.createDataFrame([(n,) for n in range(1, 61)], "id bigint")
    assert {r.component for r in G.connected_components(edges, nodes).collect()} == {1}


def test_degree_quantiles_within_rank_error(spark):
    text = [f"{i} " + " ".join(str(j) for j in range(i % 17)) for i in range(1, 500)]
    degrees = G.node_degrees(lines(spark, text))
    values = sorted(r.connections for r in degrees.collect())
    for row in G.approx_degree_quantiles(degrees).collect():
        target = -(-int(row.q * len(values) * 1000) // 1000)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.connections]
        assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(values))


def test_heavy_hitters_against_exact(spark):
    rng = random.Random(7)
    # Made-up skewed retweet log: one message holds a third of the rows.
    rows = [(1, 2, 1)] * 3000 + [(1, 2, 2)] * 300 + [(1, 2, 3)] * 60 + \
        [(1, 2, rng.randint(10, 5000)) for _ in range(5600)] + [(1, 2, None)] * 50
    df = spark.createDataFrame(rows, RETWEETS).repartition(7)
    got = {r.message_id: r.est_rows for r in heavy_hitters(df, "message_id").collect()}
    exact = Counter(r[2] for r in rows if r[2] is not None)
    n = sum(exact.values())
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(got[k] - exact[k]) <= 0.005 * n for k in got)


def test_approx_distinct_small_groups_exact(spark):
    rows = [(1, s, m) for m in range(1, 30) for s in range(m * 3) for _ in range(2)] + [(1, None, 99)]
    got = {r.message_id: r.distinct_retweeters for r in approx_distinct(
        spark.createDataFrame(rows, RETWEETS), "message_id", "subscriber_id", name="distinct_retweeters").collect()}
    assert got == {**{m: m * 3 for m in range(1, 30)}, 99: 0}
