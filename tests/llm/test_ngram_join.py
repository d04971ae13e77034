import random
import re

import numpy as np
import pytest

from tidemark.llm import ngram_join
from tidemark.llm.hashing import shingles
from tidemark.llm.ngram_join import keep_one_of_each, link_documents, link_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_set(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(texts, width, percent):
    sets = [word_set(t, width) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = min(label[i], label[j])
    return [(len(s), c) for s, c in zip(sets, label)]


def made_texts(n):
    rng = random.Random(3)
    bases = [[f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 8, 12, 30, 90]))] for _ in range(12)]
    texts = [None, "", " \n", "É é", "é É", "one", "One", "a b\x0bc"]
    for _ in range(n):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = rng.choice(["X", "w5", "new"])
        texts.append(" ".join(words[rng.choice([0, 0, 1]):]))
    return texts


@pytest.mark.parametrize("width,percent,group", [(3, 90, 1000), (5, 80, 7)])
def test_components_equal_comparing_all_pairs(spark, monkeypatch, width, percent, group):
    monkeypatch.setattr(ngram_join, "GROUP", group)
    texts = made_texts(140)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component int")
    want = brute_force(texts, width, percent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs, width, percent).collect()}
    assert got == dict(enumerate(want))
    kept = sorted(r.doc_id for r in keep_one_of_each(docs, width, percent).collect())
    assert kept == [i for i, (_, c) in enumerate(want) if c == i]


def test_tree_finds_every_link():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 60).astype(np.uint64)
    sets = {tuple(np.unique(np.where(rng.random(60) < 0.05, rng.integers(0, 2**63, 60).astype(np.uint64), base))) for _ in range(80)}
    sets = [np.asarray(s, np.uint64) for s in sets]
    label = list(range(len(sets)))
    for a, b in link_sets(sets, label, 90):
        old, new = label[b], label[a]
        label = [new if x == old else x for x in label]
    want = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 90 * (len(a) + len(b) - shared):
                old, new = want[i], want[j]
                want = [new if x == old else x for x in want]
    assert len(set(zip(label, want))) == len(set(label)) == len(set(want))


def test_shared_ngrams_are_counted_for_all_pairs(monkeypatch):
    rng = np.random.default_rng(4)
    grams = rng.integers(0, 2**64, 300, np.uint64)
    sets = [np.unique(rng.choice(grams, rng.integers(1, 200))) for _ in range(90)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    for at_once, few, columns in [(4_000_000, 32, 4096), (700, 32, 7), (4_000_000, 500, 4096)]:
        for name, value in {"AT_ONCE": at_once, "FEW": few, "COLUMNS": columns}.items():
            monkeypatch.setattr(ngram_join, name, value)
        shared = ngram_join.count_shared(sets)
        assert all(shared[i][j] == want[i][j] for i in range(90) for j in range(90) if i != j)


def test_texts_that_share_a_sentence_do_not_meet(spark, monkeypatch):
    rng = random.Random(6)
    sentences = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(101)]
    texts = [f"{a} {b}" for a, b in zip(sentences, sentences[1:])]
    keys = [set(ngram_join.part_keys(shingles(t, 3), 90).tolist()) for t in texts]
    assert sum(not a.isdisjoint(b) for a, b in zip(keys, keys[1:])) > 10
    met, joined = [], ngram_join._joined
    monkeypatch.setattr(ngram_join, "_joined", lambda docs, groups, *bound: met.append(groups.count()) or joined(docs, groups, *bound))
    linked = link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 90)
    assert linked.where("doc_id = component_id").count() == 100
    assert met[1] == 0


def test_large_sets_that_share_little_are_not_near(spark):
    rng = np.random.default_rng(5)
    same = rng.integers(0, 2**63, 400).astype(np.uint64)
    sets = [np.unique(np.append(same, rng.integers(0, 2**63, 4000 + 40 * i).astype(np.uint64))) for i in range(8)]
    sets.append(sets[0][50:])
    rows = [(0, 0, i, i, len(s), bytearray(ngram_join.gram_counts(s))) for i, s in enumerate(sets)]
    meeting = spark.createDataFrame(rows, "bucket long, group long, set_id long, class long, n_shingles long, counts binary")
    assert [tuple(r) for r in ngram_join._near_sets(meeting, 80).collect()] == [(0, 8)]


def test_counts_never_exceed_the_difference():
    rng = np.random.default_rng(2)
    base = np.unique(rng.integers(0, 2**63, 2100).astype(np.uint64))
    for left in (2099, 2040, 1900):
        one, other = ngram_join.level_counts([ngram_join.gram_counts(base), ngram_join.gram_counts(base[:left])])
        assert abs(one - other).sum() == len(base) - left


def test_odd_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(30_000))
    rows = [(None, "a b c"), (None, "a b c"), (7, "a b c"), (7, "a b c"), (8, long_text), (9, long_text + " end"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.component_id or 0, r.n_shingles) for r in link_documents(docs).collect())
    assert got == [(0, 0), (7, 1), (7, 1), (7, 1), (7, 1), (8, 29_996), (8, 29_997)]
    assert link_documents(docs.limit(0)).count() == 0 and len(shingles("", 3)) == 0
