"""Communities of a graph, against a plain one-node-at-a-time version."""

import random
from collections import defaultdict

from tests.test_graph_structure import neighbours_of
from tidemark.operators.communities import graph_communities


def modularity(graph, community):
    ends = sum(map(len, graph.values()))
    size = defaultdict(int)
    for node, others in graph.items():
        size[community[node]] += len(others)
    inside = sum(community[a] == community[b] for a, others in graph.items() for b in others)
    return inside / ends - sum((d / ends) ** 2 for d in size.values())


def plain_communities(graph):
    """Move one node at a time, then whole communities, as long as modularity rises."""
    weights = {a: {b: 1.0 for b in others} for a, others in graph.items()}
    total, found = sum(map(len, graph.values())), {a: a for a in graph}
    while True:
        degree = {a: sum(row.values()) for a, row in weights.items()}
        community, size, moved, any_moved = {a: a for a in weights}, dict(degree), True, False
        while moved:
            moved = False
            for a, row in weights.items():
                into = defaultdict(float, {community[a]: 0.0})
                for b, w in row.items():
                    if b != a:
                        into[community[b]] += w
                size[community[a]] -= degree[a]
                best = max(into, key=lambda c: (round(into[c] - degree[a] * size[c] / total, 9), c == community[a]))
                moved |= best != community[a]
                community[a] = best
                size[best] += degree[a]
            any_moved |= moved
        if not any_moved:
            return found
        found = {a: community[c] for a, c in found.items()}
        merged = defaultdict(lambda: defaultdict(float))
        for a, row in weights.items():
            for b, w in row.items():
                merged[community[a]][community[b]] += w
        weights = merged


def test_as_good_as_the_plain_version(spark):
    rng = random.Random(10)
    lines = []
    for a in range(240):  # twelve groups of twenty nodes, loosely joined
        near = [a // 20 * 20 + rng.randrange(20) for _ in range(5)]
        lines.append(" ".join(map(str, [a, *near, *(rng.randrange(240) for _ in range(rng.randrange(3)))])))
    lines += ["900 901", "950", "# x"]
    graph = neighbours_of(lines)
    found = {r.id: r.community for r in graph_communities(spark.createDataFrame([(line,) for line in lines], "value string")).collect()}
    assert set(found) == set(graph) and found[950] == 950 and found[901] == 900
    assert modularity(graph, found) >= 0.95 * modularity(graph, plain_communities(graph))
    for community in set(found.values()):
        reached, open_ = set(), [community]
        while open_:
            node = open_.pop()
            if node not in reached:
                reached.add(node)
                open_ += [b for b in graph[node] if found[b] == community]
        assert community == min(reached) and reached == {a for a, c in found.items() if c == community}
