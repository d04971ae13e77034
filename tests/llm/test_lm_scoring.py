import random
import re
from collections import Counter
from math import log10

from tidemark.llm.lm_scoring import score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_base_is_exact_and_the_model_beats_it(spark):
    rng = random.Random(4)
    tongues = [[f"{c}{i}" for i in range(400)] for c in "ABÉ"]
    texts = [None, "", " "] + [" ".join(rng.choice(t)[:rng.randint(2, 4)] for _ in range(rng.randint(1, 300))) for t in tongues * 60]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    got = {r.doc_id: r for r in score_texts(docs, "doc_id % 5 != 1").collect()}
    tokens = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert abs(row.base_score - sum(log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)) < 1e-6
        assert row.score < 0
    held = [r for i, r in got.items() if i % 5 == 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a a"), (None, "a a"), (1, "b " * 5000), (1, None)], "doc_id long, text string")
    rows = score_texts(docs, "doc_id = 1").collect()
    assert len(rows) == 4 and sorted(r.trains for r in rows) == [False, False, True, True]
    assert score_texts(docs.limit(0), "true").count() == 0


def test_many_contexts_keep_own_counts_and_get_learned_weights(spark):
    """Each word is given by the two before it, which makes thousands of contexts."""
    rng = random.Random(5)
    follows, texts = {}, []
    for _ in range(6000):
        words = [rng.randrange(120), rng.randrange(120)]
        while len(words) < 40:
            words.append(follows.setdefault((words[-2], words[-1]), rng.randrange(120)))
        texts.append(" ".join(f"w{w}" for w in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = score_texts(docs, "doc_id % 5 != 1").where("NOT trains").collect()
    assert -sum(r.score for r in held) / log10(2) < 0.85 * sum(r.n_tokens for r in held)
