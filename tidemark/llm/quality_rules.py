"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Each rule compares one measure of a text with a cutoff. The cutoffs are tightened along one fixed
sequence, rule after rule, and a labelled holdout decides how far: an exact binomial test must show,
in each stratum of its own, that all rules together reject less than a stated share of the good
documents. As the sequence is fixed and each step rejects what the one before did, its tests need no
correction among themselves; the strata share one error budget (Bonferroni). Of the steps shown to
be safe, the one that tells labelled good and bad documents apart best is taken. A stratum with too
few labels to show anything uses the cutoffs of all strata pooled, for which the bound holds over
the pool and not for that stratum alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import WORD, sized_broadcast, text_or_empty, words_of
from tidemark.session import cut_lineage

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
#: Too short, or over a fifth of the words in repeated windows: rejected whatever the cutoffs.
BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Rule:
    """Reject a document when ``value`` (an SQL expression over the measures) exceeds the cutoff.

    Cutoffs tried are ``top``, ``top - step``, ... down to ``step``.
    """

    name: str
    value: str
    step: float
    top: float

    @property
    def tried(self) -> int:
        return round(self.top / self.step)


RULES = (
    Rule("symbols", "n_symbols / greatest(word_chars, 1)", 0.01, 1.0),
    Rule("long_words", "word_chars / greatest(n_words, 1)", 0.5, 60.0),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", 0.02, 1.0),
    Rule("repeated_words", "n_repeat_words / greatest(n_words, 1)", 0.01, 1.0),
)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the measures of each whole text; columns of the same names are replaced.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_lines``, lines with a
    word; ``n_dup_lines``, those equal to an earlier one; ``n_repeat_words``, words inside windows
    of five words that occur twice or more. A null or empty text has zero of each.
    """
    text = F.col("text")
    # The row itself is carried as one column, so that none of its names can clash with those here.
    base = docs.select(F.struct("*").alias("row"), text_or_empty().alias("text")).withColumns({
        "_words": words_of(text),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
    })
    counted = base.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
    }).drop("_words", "_lines")
    windows = counted.withColumn("_windows", F.expr(
        "CASE WHEN n_words >= 5 THEN transform(sequence(0, size(_hashes) - 5), i ->"
        " xxhash64(_hashes[i], _hashes[i + 1], _hashes[i + 2], _hashes[i + 3], _hashes[i + 4])) END"
    )).drop("_hashes")
    # Only a text with a repeated window pays for finding where the repeats are.
    ordered = windows.withColumn("_ordered", F.expr(
        "CASE WHEN size(array_distinct(_windows)) < size(_windows)"
        " THEN sort_array(transform(_windows, (h, i) -> struct(h, i))) END"
    )).drop("_windows")
    starts = ordered.withColumn("_starts", F.expr(
        "sort_array(transform(filter(_ordered, (w, k) -> (k > 0 AND _ordered[greatest(k - 1, 0)].h = w.h)"
        " OR (k < size(_ordered) - 1 AND _ordered[least(k + 1, size(_ordered) - 1)].h = w.h)), w -> w.i))"
    )).drop("_ordered")
    # As the output of explode, the count is worked out once. A filter on a plain column would be
    # moved below these steps with all of them written into it.
    return starts.withColumn("n_repeat_words", F.explode(F.array(F.expr(
        "coalesce(aggregate(_starts, struct(-5 AS last, 0L AS covered),"
        " (seen, i) -> struct(i AS last, seen.covered + least(5, i - seen.last) AS covered),"
        " seen -> seen.covered), 0L)"
    )))).select(*[F.col("row")[name].alias(name) for name in docs.columns if name not in MEASURES], *MEASURES)


def choose_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: tuple[Rule, ...] = RULES,
    max_false_rejection: float = 0.02,
    error: float = 0.05,
) -> DataFrame:
    """The cutoffs of each stratum: ``pooled``, ``stratum``, then one column a rule (null: none).

    ``measured`` holds the labelled documents with their measures, ``labels`` their ``quality``
    (1: good, 0: bad; a document labelled twice is good if either label says so). Of the good
    documents that pass the base rule, all cutoffs together reject at most ``max_false_rejection``,
    with probability ``1 - error`` for all strata at once. The row with ``pooled`` is for strata that
    have none of their own.
    """
    grades = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("grade"))
    # Each document as the step of the sequence that is the first to reject it.
    before, steps = 0, []
    for rule in rules:
        above = F.least(F.ceil((F.expr(rule.value) - 1e-9) / rule.step).cast("int") - 1, F.lit(rule.tried))
        steps.append(F.when(above >= 1, before + rule.tried + 1 - above))
        before += rule.tried
    step = F.least(*steps, F.lit(before + 1))
    found = measured.where(f"NOT ({BASE_RULE})").select("doc_id", F.col(stratum).alias("stratum"), step.alias("step")).join(grades, "doc_id")
    # At most one row for each stratum and step, however large the holdout is.
    by_step = cut_lineage(found.groupBy("stratum", "step").agg(F.count_if(F.col("grade") == 1).alias("good"), F.count_if(F.col("grade") == 0).alias("bad")), "rule-steps")
    tests = by_step.select("stratum").distinct().count() + 1
    counts = by_step.select(F.lit(False).alias("pooled"), "*").unionByName(
        by_step.groupBy("step").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).select(
            F.lit(True).alias("pooled"), F.lit(None).cast(by_step.schema["stratum"].dataType).alias("stratum"), "*"))
    none = counts.select("pooled", "stratum", F.lit(0).alias("step"), F.lit(0).cast("long").alias("good"), F.lit(0).cast("long").alias("bad")).distinct()
    mine = Window.partitionBy("pooled", "stratum")
    so_far = mine.orderBy("step")
    tried = counts.unionByName(none).select(
        "pooled", "stratum", "step", F.sum("good").over(mine).alias("n"), F.sum("good").over(so_far).alias("rejected"),
        F.sum("bad").over(so_far).alias("caught"), F.lead("step", 1, before + 1).over(so_far).alias("next")).where(F.col("step") <= before)
    # P(at most `rejected` of n | true share): the lower tail of the binomial, term by term.
    share = max_false_rejection
    term = f"CASE WHEN i = 0 THEN s.term ELSE s.term + ln((n - i + 1D) / i) + ln({share}D / (1 - {share}D)) END"
    tail = F.expr(
        f"CASE WHEN rejected >= n * {share}D THEN 1D ELSE aggregate(sequence(0L, rejected),"
        f" struct(n * ln(1 - {share}D) AS term, 0D AS total), (s, i) -> struct({term} AS term, s.total + exp({term}) AS total), s -> s.total) END")
    # Up to the next step that rejects a labelled document all do equally well: stop halfway.
    best = tried.where(tail <= error / tests).groupBy("pooled", "stratum").agg(
        F.max_by(F.expr("(step + next - 1) div 2"), F.struct(F.col("caught") - F.col("rejected"), -F.col("step"))).alias("step"))
    before, cutoffs = 0, []
    for rule in rules:
        taken = F.least(F.col("step") - before, F.lit(rule.tried))
        cutoffs.append(F.when(taken > 0, (rule.tried + 1 - taken) * F.lit(rule.step)).alias(rule.name))
        before += rule.tried
    return cut_lineage(best.select("pooled", "stratum", *cutoffs), "cutoffs")


def apply_rules(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (names) and ``kept`` to measured documents.

    The fixed base rule rejects texts of fewer than ten words and texts of which over a fifth of
    the words stand in repeated windows. A stratum without cutoffs of its own has the pooled ones;
    where not even the pool has enough labels, the base rule stands alone. Columns of the names
    added are replaced.
    """
    names = [rule.name for rule in rules]
    pool = cutoffs.where("pooled").select(*names).first() or dict.fromkeys(names)
    own = cutoffs.where("NOT pooled").select(F.col("stratum").alias("judged"), F.struct(*names).alias("cuts"))
    values = F.struct(*[F.expr(rule.value).alias(rule.name) for rule in rules])
    rows = measured.select(F.struct("*").alias("row"), F.col(stratum).alias("stratum"), values.alias("value"), F.expr(BASE_RULE).alias("base_failed"))
    cut = {name: F.when(F.col("cuts").isNotNull(), F.col("cuts")[name]).otherwise(F.lit(pool[name]).cast("double")) for name in names}
    failed = F.array_compact(F.array(*[F.when(F.col("value")[name] > cut[name] + 1e-9, F.lit(name)) for name in names]))
    added = ("base_failed", "failed_rules", "kept")
    return (
        rows.join(sized_broadcast(own), F.col("stratum").eqNullSafe(F.col("judged")), "left")
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select(*[F.col("row")[name].alias(name) for name in measured.columns if name not in added], *added)
    )


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", keep_text: bool = True) -> DataFrame:
    """Documents with their measures and verdict; cutoffs come from the labelled ones.

    Texts are measured once: the cutoffs and the verdicts both read the stored measures. Without
    ``keep_text`` the texts are neither stored nor returned.
    """
    measured = measure_texts(docs)
    measured = cut_lineage(measured if keep_text else measured.drop("text"), "measures")
    return apply_rules(measured, choose_cutoffs(measured, labels, stratum), stratum)
