import random
import re
from math import comb

from tidemark.llm.quality_rules import apply_rules, choose_cutoffs, judge_documents, measure_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def test_measures_match_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "é😀 # a\x0bb", "a " * 40, "a b c d e x a b c d e", "x\nx\n \n \nx y"]
    texts += [" ".join(rng.choice("abc") + rng.choice(["", "\n"]) for _ in range(rng.randint(0, 40))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, h string")
    for row in measure_texts(docs).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == by_hand(texts[row.doc_id])
        assert row.h == "kept"


COLUMNS = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def rejected_share_is_safe(rejected, n, error):
    return sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(rejected + 1)) <= error


def test_cutoffs_pass_the_exact_binomial_test(spark):
    """Good documents have up to 10% symbols, bad ones 5% or 30%: a strict cutoff would cost too many."""
    rng = random.Random(1)
    rows, grades = [], []
    for i in range(6000):
        good = i % 5 > 0
        symbols = (rng.choice([0] * 9 + [10, 20]) if i % 2 else rng.choice([0] * 200 + [20])) if good else rng.choice([10, 60])
        rows.append((i, "en" if i % 2 else None, 40, 200, symbols, 3, 0, 0))
        grades.append((i, int(good)))
    measured = spark.createDataFrame(rows, COLUMNS)
    cutoffs = choose_cutoffs(measured, spark.createDataFrame(grades, "doc_id long, quality int"))
    judged = {r.doc_id: r.kept for r in apply_rules(measured, cutoffs).collect()}
    for lang in ("en", None):
        good = [r[0] for r in rows if r[1] == lang and r[0] % 5]
        assert rejected_share_is_safe(sum(not judged[i] for i in good), len(good), 0.05 / 3)
    assert not any(judged[r[0]] for r in rows if r[4] == 60)
    # In the stratum where few good documents have symbols, those with fewer symbols go too.
    assert not any(judged[r[0]] for r in rows if r[4] == 10 and r[1] is None)
    assert all(judged[r[0]] for r in rows if r[4] == 10 and r[1] == "en")


def test_strata_with_few_labels_use_pooled_cutoffs(spark):
    rows = [(i, "en" if i < 900 else "fr" if i < 930 else "de", 40, 200, 40 if i % 3 == 0 else 0, 3, 0, 0) for i in range(960)]
    measured = spark.createDataFrame(rows, COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(930)], "doc_id long, quality int")  # none in German
    cutoffs = choose_cutoffs(measured, labels)
    assert sorted((r.pooled, r.stratum) for r in cutoffs.collect()) == [(False, "en"), (True, None)]
    assert all(r.kept == (r.doc_id % 3 > 0) for r in apply_rules(measured, cutoffs).collect())


def test_columns_of_any_name_stay(spark):
    text = "one two three four five six seven eight nine ten"
    names = ["_words", "_cuts", "_stratum", "_starts", "row", "stratum", "value", "cuts", "judged", "grade", "step", "quality"]
    docs = spark.createDataFrame([(1, text, "en", *names)], ["doc_id", "text", "lang", *names])
    row = judge_documents(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int")).first()
    assert row.kept and row.text == text and [row[name] for name in names] == names


def test_few_labels_leave_only_the_base_rule(spark):
    docs = spark.createDataFrame(
        [(1, "one two three four five six seven eight nine ten", "en"), (2, "short", None), (None, None, None), (2, "short", None)],
        "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 1)], "doc_id long, quality int")
    assert sorted(r.kept for r in judge_documents(docs, labels).collect()) == [False, False, False, True]
    assert judge_documents(docs.limit(0), labels.limit(0)).count() == 0
