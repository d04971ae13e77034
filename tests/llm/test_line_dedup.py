import random

from tidemark.llm.line_dedup import dedup_lines, one_word_apart

DOCS = "doc_id long, text string, lang string, line_no int"


def distance_at_most_one(a: list[str], b: list[str]) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] if len(a) < len(b) else a[i + 1:] == b[i + 1:]


def brute_force(rows: list[tuple[int, str]]) -> dict[int, str]:
    seen, out = [], {}
    for doc_id, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            words = line.split()
            near = any(a == words or min(len(a), len(words)) >= 5 and distance_at_most_one(a, words) for a in seen)
            if not words or not near:
                kept.append(line)
            if words:
                seen.append(words)
        out[doc_id] = "\n".join(kept)
    return out


def test_same_lines_as_comparing_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = ["red", "blue", "green", "sun", "moon", "sea"]
    bases = [[rng.choice(vocabulary) for _ in range(rng.randint(1, 9))] for _ in range(12)]
    rows = []
    for doc_id in range(60):
        lines = []
        for _ in range(rng.randint(0, 5)):
            words = list(rng.choice(bases))
            for _ in range(rng.choice([0, 0, 1, 2])):
                i = rng.randrange(len(words) + 1)
                words[i:i + rng.randint(0, 1)] = [rng.choice(vocabulary)] * rng.randint(0, 1)
            lines.append(" ".join(words))
        rows.append((doc_id, "\n".join(lines)))
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in rows], DOCS)
    result = dedup_lines(docs).collect()
    assert {r.doc_id: r.text for r in result} == brute_force(rows)
    assert result[0].line_no == 1 and result[0].lang == "en"


def test_odd_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(3000))
    rows = [(1, None), (2, ""), (None, "a b c d e f"), (3, "a b c d e f\n\n"), (3, "a b c d e f\n\n"),
            (4, long_line), (5, long_line.replace("w7 ", "x ")), (6, "x\ny\nx")]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS)
    got = sorted(((r.doc_id, r.text) for r in dedup_lines(docs).collect()), key=str)
    want = [(1, None), (2, ""), (None, ""), (3, "a b c d e f\n\n"), (3, "a b c d e f\n\n"), (4, long_line), (5, ""), (6, "x\ny")]
    assert got == sorted(want, key=str)
    assert dedup_lines(docs.limit(0)).count() == 0


def test_words_are_compared_as_by_hand(spark):
    rng = random.Random(6)
    pairs = [([rng.choice("ab") for _ in range(rng.randint(1, 6))], [rng.choice("ab") for _ in range(rng.randint(1, 6))]) for _ in range(400)]
    rows = spark.createDataFrame(pairs, "a array<string>, b array<string>").withColumn("near", one_word_apart("a", "b")).collect()
    assert all(r.near == distance_at_most_one(r.a, r.b) for r in rows) and {r.near for r in rows} == {True, False}


def test_many_lines_and_columns_of_any_name(spark):
    text = "\n".join(f"line {i} of a long text" for i in range(0, 40_000_000, 2011))
    names = ["_gone", "_key", "gone", "row", "row_key", "lines"]
    docs = spark.createDataFrame([(1, text, *names), (2, text + "\nend", *names)], ["doc_id", "text", *names])
    first, second = dedup_lines(docs, min_words=50).orderBy("doc_id").collect()
    assert first.text == text and second.text == "end" and second.n_removed_lines == text.count("\n") + 1
    assert [second[name] for name in names] == names
