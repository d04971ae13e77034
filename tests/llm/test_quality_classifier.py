import random

from tidemark.llm.quality_classifier import score_quality, train_quality_model


def test_held_out_texts_are_told_apart(spark):
    """Made-up prose against made-up junk: shouted, repeated and table-like text."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(["ta", "re", "no", "li"]) for _ in range(rng.randint(1, 4)))
    rows, labels = [], []
    for i in range(600):
        words, label = [word() for _ in range(rng.randint(5, 80))], int(i % 4 > 0)
        junk = [lambda w: " ".join(f"{x.upper()}!!" for x in w), lambda w: " ".join(x for x in w for _ in range(6)), " | ".join][i % 3]
        rows.append((i, " ".join(words) if label else junk(words), "kept"))
        labels.append((i, label))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    model = train_quality_model(docs, known.where("doc_id < 400"))
    scored = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert sum((scored[i] >= 0.5) == bool(label) for i, label in labels[400:]) >= 0.98 * 200


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "x " * 50_000), (2, "é")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, 1), (3, 0)], "doc_id long, quality int")
    scores = [r.score for r in score_quality(docs, train_quality_model(docs, labels)).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert score_quality(docs.limit(0), train_quality_model(docs.limit(0), labels.limit(0))).count() == 0
