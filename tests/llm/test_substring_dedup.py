import random

from tidemark.llm import substring_dedup
from tidemark.llm.substring_dedup import dedup_passages, later_windows


def brute_force(texts, length=100):
    seen, out = set(), []
    for data in ((t or "").encode() for t in texts):
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i:i + length]
            if window in seen:
                gone[i:i + length] = b"\x01" * length
            seen.add(window)
        out.append(bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_search_finds_all_later_windows():
    rng = random.Random(2)
    rows = [(d, 7 * d, bytes(rng.choice(b"ab") for _ in range(60))) for d in range(30)]
    seen, want = set(), set()
    for row, (_, start, data) in enumerate(rows):
        for i in range(len(data) - 9):
            if data[i:i + 10] in seen:
                want |= {(row, start + j) for j in range(i, i + 10)}
            seen.add(data[i:i + 10])
    assert {(r, i) for r, a, b in later_windows(rows, 10) for i in range(a, b)} == want


def test_same_bytes_remain_as_by_brute_force(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["sun", "möön", "sea", "of", "x", "star", "cloud", "river"]) + str(rng.randrange(30))
    passages = [" ".join(word() for _ in range(rng.randint(15, 60))) for _ in range(8)]
    texts = [None, "", "é" * 400, "ab " * 100, "x" * 99, "x" * 100, "x" * 101]
    for _ in range(80):
        parts = [rng.choice(passages)[rng.randint(0, 60):] if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randint(1, 50))) for _ in range(rng.randint(1, 4))]
        texts.append(" ".join(parts))
    texts += texts[20:30]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    got = {r.doc_id: bytes(r.kept) for r in dedup_passages(docs).collect()}
    assert got == dict(enumerate(brute_force(texts)))


def test_common_anchors_are_compared_window_by_window(spark, monkeypatch):
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = noise(260)
    texts = [noise(rng.randint(0, 90)) + passage[rng.randint(0, 20):rng.randint(230, 260)] + noise(rng.randint(0, 90)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = dict(enumerate(brute_force(texts)))
    for most in (1, 5, 1000):
        monkeypatch.setattr(substring_dedup, "ANCHOR_REGIONS", most)
        assert {r.doc_id: bytes(r.kept) for r in dedup_passages(docs).collect()} == want


def test_few_windows_of_a_common_passage_are_counted_one_by_one(spark, monkeypatch):
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdefgh") for _ in range(400))
    texts = ["".join(rng.choice("uvwxyz ") for _ in range(150)) + passage + "".join(rng.choice("uvwxyz ") for _ in range(150)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted, store = {}, substring_dedup.cut_lineage

    def counting(df, purpose):
        stored = store(df, purpose)
        counted[purpose] = stored.count()
        return stored

    monkeypatch.setattr(substring_dedup, "cut_lineage", counting)
    monkeypatch.setattr(substring_dedup, "ANCHOR_REGIONS", 1)
    assert {r.doc_id: bytes(r.kept) for r in dedup_passages(docs).collect()} == dict(enumerate(brute_force(texts)))
    assert 0 < counted["windows"] <= 40 * 2 * substring_dedup.RUN


def test_regions_are_cut_from_the_texts_once(spark, monkeypatch):
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    common, rare = noise(300), noise(300)
    texts = [noise(60) + common + noise(60) for _ in range(20)] + [noise(60) + rare + noise(60) for _ in range(3)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cuts, store = [], substring_dedup.cut_lineage

    def noting(df, purpose):
        if "encode(" in df._jdf.queryExecution().optimizedPlan().toString():
            cuts.append(purpose)
        return store(df, purpose)

    monkeypatch.setattr(substring_dedup, "cut_lineage", noting)
    monkeypatch.setattr(substring_dedup, "ANCHOR_REGIONS", 5)
    assert {r.doc_id: bytes(r.kept) for r in dedup_passages(docs).collect()} == dict(enumerate(brute_force(texts)))
    assert len(cuts) == 1


def test_odd_rows(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    assert sorted(len(r.kept) for r in dedup_passages(docs).collect()) == [0, 0, len(text), len(text)]
    assert dedup_passages(docs.limit(0)).count() == 0
