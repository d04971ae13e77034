import random
from collections import defaultdict

from tidemark.llm.mixing import mix_documents, repeat_documents, target_sizes


def water_fill(sizes: dict, weights: dict, budget: float, epochs: float) -> dict:
    held: dict = {}
    while True:
        free = [s for s in sizes if s not in held]
        level = (budget - sum(held.values())) / (sum(weights[s] for s in free) or 1)
        above = [s for s in free if level * weights[s] > epochs * sizes[s]]
        if not above:
            return held | {s: level * weights[s] for s in free}
        held |= {s: epochs * sizes[s] for s in above}


def test_targets_match_filling_step_by_step(spark):
    rng = random.Random(2)
    for _ in range(4):
        sizes = {f"s{i}": rng.randint(1, 1000) for i in range(9)}
        weights = {s: rng.choice([1.0, 2.0, 3.0]) for s in sizes}
        budget = 1.5 * sum(sizes.values())
        rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight double")
        want = water_fill(sizes, weights, budget, 2.0)
        for row in target_sizes(rows, budget, 2.0).collect():
            assert abs(row.target - want[row.source]) < 1e-6 * budget


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", None]), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    mixed = mix_documents(docs).collect()
    taken, targets = defaultdict(int), {}
    for row in mixed:
        assert row.taken == row.copies * row["size"] and 0 <= row.copies <= 2
        taken[row.source] += row.taken
        targets[row.source] = row.target
    assert all(abs(taken[s] - targets[s]) <= 60 for s in targets)
    again = mix_documents(docs.repartition(7)).collect()
    assert {r.doc_id: r.copies for r in mixed} == {r.doc_id: r.copies for r in again}
    assert repeat_documents(mix_documents(docs)).count() == sum(r.copies for r in mixed)


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "", "a"), (1, "", "a"), (2, "x y", "a"), (2, "x y", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mix_documents(docs).count() == 5
    assert mix_documents(docs.limit(0)).count() == 0
