"""Influence and circles in the retweet network, against plain versions on small networks."""

import random

import pytest

from tidemark.operators import network
from tidemark.operators.network import retweet_circles, user_influence
from tidemark.schemas import RETWEETS
from tidemark.session import deal


def plain_network(rows):
    users = {u for row in rows for u in row[:2] if u is not None}
    return users, {(s, u) for u, s, _ in rows if None not in (s, u) and s != u}


def plain_influence(users, links, damping=0.85):
    value = {u: 1 / len(users) for u in users}
    out = {s: [u for v, u in links if v == s] for s in users}
    for _ in range(300):
        after = dict.fromkeys(users, (1 - damping) / len(users))
        for s, targets in out.items():
            for u in targets or users:
                after[u] += damping * value[s] / len(targets or users)
        value = after
    return value


def plain_circles(users, links):
    reach = {u: {u} for u in users}
    for _ in users:
        for s, u in links:
            reach[s] |= reach[u]
    return {u: (min(v for v in reach[u] if u in reach[v]), sum(u in reach[v] for v in reach[u])) for u in users}


def test_influence_and_circles(spark):
    rng = random.Random(11)
    rows = [(rng.randint(1, 40), rng.randint(1, 40), rng.randint(1, 3)) for _ in range(70)]
    # Two rings with a link between them, a chain, a self-retweet, nulls and repeats.
    rows += [(101 + i if i % 3 < 2 else 99 + i, 100 + i, 1) for i in range(6)] + [(100, 104, 1)] + [(i, 100 + i % 6, 1) for i in range(1, 20)]
    rows += [(200 + i, 201 + i, 1) for i in range(4)] + [(203, 203, 1), (None, 205, 1), (277, None, 2), (None, None, None), (201, 202, 9), (201, 202, 9)]
    users, links = plain_network(rows)
    retweets = spark.createDataFrame(rows, RETWEETS)
    found = {r.user_id: r.influence for r in user_influence(retweets).collect()}
    assert found == pytest.approx(plain_influence(users, links), rel=1e-3)
    assert sum(found.values()) == pytest.approx(1, rel=1e-6)
    assert {r.user_id: (r.circle, r.members) for r in retweet_circles(retweets).collect()} == plain_circles(users, links)


@pytest.mark.parametrize("few", [0, 1000])
def test_circles_read_the_links_a_few_times_a_step(spark, monkeypatch, few):
    # A ring, a chain of nine users into it and one out of it, a self-retweet, nulls and repeats.
    rows = [(i, i % 7 + 1, 1) for i in range(1, 8)] + [(20 + i, 21 + i, 1) for i in range(9)] + [(29, 1, 1), (3, 40, 1), (40, 41, 2)]
    rows += [(50, 50, 1), (None, 51, 1), (52, None, 1), (None, None, None), (1, 2, 1), (1, 2, 1)]
    retweets, scans, store = spark.createDataFrame(rows, RETWEETS), [], network.cut_lineage

    def noting(df, purpose):
        scans.append(df._jdf.queryExecution().optimizedPlan().toString().count("Relation ["))
        return store(df, purpose)

    monkeypatch.setattr(network, "cut_lineage", noting)
    monkeypatch.setattr(network, "FEW_USERS", few)
    assert {r.user_id: (r.circle, r.members) for r in retweet_circles(retweets).collect()} == plain_circles(*plain_network(rows))
    assert max(scans) <= 3


def test_no_retweets(spark):
    retweets = spark.createDataFrame([], RETWEETS)
    assert user_influence(retweets).count() == 0 and retweet_circles(retweets).count() == 0


def test_a_dealt_table_stays_in_place_when_joined(spark):
    kept = deal(spark.range(1000).selectExpr("id % 50 AS user", "id AS item"), "user").persist()
    assert kept.count() == 1000  # fills it; only then is its place known
    joined = spark.range(50).withColumnRenamed("id", "user").hint("merge").join(kept, "user")
    # What makes the kept table itself comes after the word InMemoryRelation.
    plan = joined._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")
    assert len(plan) == 2 and plan[0].count("Exchange hashpartitioning") == 1
    assert joined.count() == 1000
    kept.unpersist()
