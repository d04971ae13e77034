"""Triangles, clustering and cores of small graphs, against plain versions."""

import itertools
import random

import pytest

from tidemark.operators import graph as operators
from tidemark.operators.graph import node_clustering, node_cores


def neighbours_of(lines):
    found = {}
    for line in lines:
        head, *rest = line.split(" ")
        if head.isdigit():
            found.setdefault(int(head), set())
            for other in map(int, filter(str.isdigit, rest)):
                found.setdefault(other, set()).add(int(head))
                found[int(head)].add(other)
    return {node: others - {node} for node, others in found.items()}


def plain_clustering(graph):
    rows = {}
    for node, others in graph.items():
        n, joined = len(others), sum(b in graph[a] for a, b in itertools.combinations(others, 2))
        rows[node] = (n, joined, 2 * joined / (n * (n - 1)) if n > 1 else None)
    return rows


def plain_cores(graph):
    left, cores, k = {node: set(others) for node, others in graph.items()}, {}, 0
    while left:
        node = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[node]))
        cores[node] = k
        for other in left.pop(node):
            left[other].discard(node)
    return cores


@pytest.fixture()
def lines():
    rng = random.Random(2)
    made = [" ".join(str(rng.randint(1, 60)) for _ in range(rng.randint(1, 12))) for _ in range(80)]
    # A clique, a hub of everything, a node alone, repeats, self edges and damaged lines.
    made += [f"{i} " + " ".join(str(j) for j in range(100, 109)) for i in range(100, 109)]
    return made + ["500 " + " ".join(map(str, range(1, 300))), "900", "", "# 1 2", "7  8 x", "7  8 x", "901 901 "]


def test_clustering_and_cores(spark, lines):
    adjacency = spark.createDataFrame([(line,) for line in lines], "value string")
    graph = neighbours_of(lines)
    assert {r.id: (r.neighbours, r.triangles, r.clustering) for r in node_clustering(adjacency).collect()} == plain_clustering(graph)
    assert {r.id: r.core for r in node_cores(adjacency).collect()} == plain_cores(graph)


def falling_rounds(graph):
    """How many nodes fall in each round in which all nodes look at their neighbours' values."""
    value, fell = {node: len(others) for node, others in graph.items()}, []
    while not fell or fell[-1]:
        after = {v: max(k for k in range(value[v] + 1) if sum(value[o] >= k for o in graph[v]) >= k) for v in graph}
        fell.append(sum(after[v] < value[v] for v in graph))
        value = after
    return fell


def test_cores_tell_neighbours_only_once_few_nodes_fall(spark, monkeypatch):
    rng = random.Random(4)
    made = [" ".join(map(str, [i, *rng.sample(range(60), rng.randint(1, 12))])) for i in range(60)]
    made += ["5 5", "5 5", "70", "", "x 1", "61 62", None]
    graph = neighbours_of(filter(None, made))
    fell = falling_rounds(graph)
    joined = sum(map(bool, graph.values()))
    early = next(i for i, n in enumerate(fell) if 2 * n <= joined)
    assert early and len(fell) > early + 1
    stored, store = [], operators.cut_lineage
    monkeypatch.setattr(operators, "cut_lineage", lambda df, purpose: stored.append(purpose) or store(df, purpose))
    adjacency = spark.createDataFrame([(line,) for line in made], "value string")
    assert {r.id: r.core for r in node_cores(adjacency).collect()} == plain_cores(graph)
    # One table to begin with, one for each early round and two for each later one; the last round finds nothing.
    assert len(stored) == 1 + early + 2 * (len(fell) - 1 - early)
