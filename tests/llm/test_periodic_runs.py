import random

import numpy as np
import pytest

from tidemark.llm.periodic_runs import collapse_runs, runs_of


def plain_runs(words, min_words=6, repeats=4):
    """Every run, by comparing all words with those one period later."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, repeats * period):
                shorter = (all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
                if not any(shorter):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found)


def test_runs_equal_plain_search():
    rng = random.Random(5)
    for _ in range(800):
        words, goal = [], rng.randint(0, 70)
        while len(words) < goal:
            unit = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(1, 7))]
            words += (unit * rng.randint(1, 7))[:rng.randint(1, 40)]
        assert [tuple(run) for run in runs_of(np.array(words, np.int64)).tolist()] == plain_runs(words), words


def test_long_periods_and_one_repeated_word():
    assert runs_of(np.tile(np.arange(3000), 5)).tolist() == [[0, 15000, 3000]]
    assert runs_of(np.zeros(20000, np.int64)).tolist() == [[0, 20000, 1]]


def test_documents(spark):
    texts = [None, "", " \n", "no repeats here", "so " + "very " * 9 + "good", "a b c\n" * 4, "x " * 5, "é ü\t" * 4 + "é", "so " + "very " * 9 + "good"]
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(texts)], "doc_id long, text string, Runs string, place int")
    rows = {row.doc_id: row for row in collapse_runs(docs).collect()}
    assert set(rows[0].asDict()) == {"doc_id", "text", "place", "runs", "collapsed"}
    assert [rows[i].collapsed for i in range(len(texts))] == [
        "", "", "", "no repeats here", "so very good", "a b c", "x x x x x", "é ü", "so very good"]
    assert [tuple(run) for run in rows[7].runs] == [(0, 9, 2)] and [tuple(run) for run in rows[5].runs] == [(0, 12, 3)]
    assert collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(docs, repeats=2)
