import hashlib
import random

from tidemark.llm.fingerprints import compare_versions, half_replaced, with_next_text


def pieces(text):
    return {line[i:i + 240] for line in text.split("\n") for i in range(0, len(line), 240)}


def test_likeness_equals_the_share_of_common_paragraphs(spark):
    rng = random.Random(9)
    lines = [f"line {i} " + "x" * rng.choice([1, 300]) for i in range(400)]
    texts = ["\n".join(rng.sample(lines, rng.choice([0, 1, 3, 20, 200]))) for _ in range(50)] + ["é😀\n" * 7, ""]
    ids = rng.sample(range(10**12), len(texts))
    docs = spark.createDataFrame([(i, t, "") for i, t in zip(ids, texts)], "doc_id long, text string, next_text string")
    rows = {r.doc_id: r for r in compare_versions(half_replaced(with_next_text(docs, 5))).collect()}
    ordered = sorted(zip(ids, texts), reverse=True)
    for (doc_id, text), (_, later) in zip(ordered, ordered[1:] + ordered[:1]):
        row, half = rows[doc_id], len(text) // 2
        edited = text[:len(text) - half] + later[:half]
        assert (row.next_text, row.edited_text, row.n_chars) == (later, edited, len(text))
        for other, near in ((edited, row.near_edited), (later, row.near_next)):
            a, b = pieces(text), pieces(other)
            assert abs(near - (len(a & b) / len(a | b) if a | b else 1.0)) < 1e-9
    prints = {}
    for row in rows.values():
        assert prints.setdefault(hashlib.sha256(row.text.encode()).digest(), row.fingerprint) == row.fingerprint
    assert len(set(prints.values())) == len(prints)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (None, "a"), (1, "b\nc"), (1, "b\nc"), (2, "")], "doc_id long, text string")
    rows = compare_versions(half_replaced(with_next_text(docs, 3))).collect()
    assert sorted((r.doc_id or 0, r.text, r.next_text) for r in rows)[2:] == [(1, "b\nc", r) for r in sorted([
        "b\nc", next(r.next_text for r in rows if r.text == "b\nc" and r.next_text != "b\nc")])] + [(2, "", "b\nc")]
    assert compare_versions(half_replaced(with_next_text(docs.limit(0)))).count() == 0
    assert compare_versions(half_replaced(with_next_text(docs.where("doc_id = 2")))).first().next_text == ""


def test_very_long_texts(spark):
    # Half of 100,000 paragraphs differ.
    row = spark.range(1).selectExpr(
        "array_join(transform(sequence(1, 100000), i -> concat('line ', i)), '\n') AS text",
        "array_join(transform(sequence(50001, 150000), i -> concat('line ', i)), '\n') AS edited_text", "'' AS next_text")
    found = compare_versions(row).first()
    assert (found.near_edited, found.near_next) == (50_000 / 150_000, 0.0)
