"""Quality rules: an ordered decision list learned from labelled text statistics.

``text_statistics`` measures every whole text. ``learn_rules`` covers the bad
examples one rule at a time. A candidate rule starts from each statistic, grows by
the threshold test that gains most information on two thirds of the examples, then
loses trailing tests for as long as the other third is served no worse without
them; the candidate that finds most bad examples wins. The rules come out as one
ordered Spark conditional expression, so judging a corpus runs no model code.

Defined cases: a null or empty text has zero for every statistic and fails the
fixed rules; repeated rows are judged alike; a null label is no example; with no
usable examples the list is empty and only the fixed rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlake.functions.rows import evaluate_once
from txlake.llm import textbytes as tb
from txlake.llm.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE_COUNTS = ("n_capitals", "n_marks", "n_digits", "n_lines")
#: Shares the learner may test, each a count against another.
SHARES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
}
FEATURES = ("n_words", *SHARES)
#: The most labelled rows the learner reads; they are the first by a hash of their id.
MAX_EXAMPLES = 20_000
#: Bytes of text that are measured at a time.
PIECE = 3 << 20


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


_SYMBOLS, _MARKS, _DIGITS = _table("#*$%&|<>"), _table("!?"), _table("0123456789")
_CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _measure(column: pa.Array) -> dict[str, np.ndarray]:
    texts = tb.texts_of(column)
    starts, ends = texts.spans(tb.SPACES)
    words = texts.bounds(starts)
    line_starts, line_ends = texts.spans(tb.NEWLINE)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    lines = texts.bounds(line_starts)
    document = tb.mix(texts.owners(line_starts).astype(np.uint64))
    keys = texts.hashes(line_starts, line_ends) ^ document
    _, firsts = np.unique(keys, return_index=True)
    later = np.ones(len(keys), bool)
    later[firsts] = False

    triples = tb.window_hashes(texts.hashes(starts, ends), 3)
    at = np.flatnonzero(tb.inside_documents(words, 3))
    triples = triples[at] ^ tb.mix(texts.owners(starts[at]).astype(np.uint64))
    again = tb.covered(at[tb.repeated(triples)], 3, len(starts))

    count = lambda table: tb.count_in(table[texts.data], texts.offsets)
    points = ~tb.SPACES[texts.data] & ((texts.data & 0xC0) != 0x80)
    return {
        "n_words": np.diff(words),
        "word_chars": tb.count_in(points, texts.offsets),
        "n_symbols": count(_SYMBOLS),
        "n_dup_lines": tb.count_in(later, lines),
        "n_repeat_words": tb.count_in(again, words),
        "n_capitals": count(_CAPITALS),
        "n_marks": count(_MARKS),
        "n_digits": count(_DIGITS),
        "n_lines": np.diff(lines),
    }


@F.arrow_udf(T.StructType([T.StructField(n, T.LongType()) for n in (*COUNTS, *MORE_COUNTS)]))
def _statistics(texts: pa.Array) -> pa.Array:
    """All counts of each text. Only texts travel to Python, and only numbers come back."""
    names, parts = (*COUNTS, *MORE_COUNTS), []
    for part in tb.in_pieces([pa.RecordBatch.from_arrays([texts], ["text"])], size=PIECE):
        found = _measure(part.column("text"))
        parts.append(pa.StructArray.from_arrays([pa.array(found[n].astype(np.int64)) for n in names], list(names)))
    return pa.concat_arrays(parts)


def text_statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The named columns of every row, with its counts.

    ``word_chars`` are code points inside words, ``n_dup_lines`` lines with a word
    that equal an earlier line, ``n_repeat_words`` words in three-word windows that
    the same text holds more than once.
    """
    names = (*COUNTS, *MORE_COUNTS)
    measured = docs.select(F.struct(*keep).alias("row"), _statistics(F.col(text).cast("string")).alias("counts"))
    return evaluate_once(measured).select("row", *(F.col(f"counts.{n}").alias(n) for n in names))


def feature_columns() -> dict[str, Column]:
    """The learner's inputs as expressions over the counts; a share of nothing is zero."""
    shares = {
        name: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))
        for name, (part, whole) in SHARES.items()
    }
    return {"n_words": F.col("n_words").cast("double"), **shares}


@dataclass(frozen=True)
class Test:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        column = values[self.feature]
        return column > self.threshold if self.above else column <= self.threshold

    def column(self) -> Column:
        value = feature_columns()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Test, ...]


def _matches(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for test in rule:
        out &= test.holds(values)
    return out


def _best_test(values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Test | None]:
    """The threshold test with the largest information gain for the bad class."""
    positives, total = bad.sum(), len(bad)
    best: tuple[float, Test | None] = (0.0, None)
    for name, column in values.items():
        order = np.argsort(column, kind="stable")
        value, hits = column[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(value[1:] > value[:-1])
        if not len(cuts):
            continue
        low_p, low_n = hits[cuts], cuts + 1
        for above, p, n in ((False, low_p, low_n), (True, positives - low_p, total - low_n)):
            gain = p * (np.log2(np.maximum(p, 1e-9) / n) - np.log2(positives / total))
            at = int(np.argmax(gain))
            if gain[at] > best[0] + 1e-9:
                middle = float((value[cuts[at]] + value[cuts[at] + 1]) / 2)
                best = (float(gain[at]), Test(name, above, middle))
    return best


def learn_rules(
    values: dict[str, np.ndarray], bad: np.ndarray, max_tests: int = 4, least_precision: float = 0.99, least_found: int = 5, seed: int = 7
) -> list[Rule]:
    """Rules for the bad class, in the order they were found.

    A rule counts only if at least ``least_precision`` of the examples that it
    matches are bad, in the growing and in the pruning part; learning ends when no
    such rule finds ``least_found`` further bad examples.
    """
    prune = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    left, rules = np.ones(len(bad), bool), []

    def grown(first: str) -> Rule:
        """A rule that begins with this feature's best test."""
        rule: Rule = ()
        while len(rule) < max_tests:
            inside = left & ~prune & _matches(rule, values, len(bad))
            if not bad[inside].any() or bad[inside].all():
                break
            _, test = _best_test({k: v[inside] for k, v in values.items() if rule or k == first}, bad[inside])
            if test is None:
                break
            rule += (test,)
        return rule

    def worth(rule: Rule) -> float:
        hit = left & prune & _matches(rule, values, len(bad))
        return (2 * bad[hit].sum() - hit.sum()) / hit.sum() if hit.any() else -1.0

    def found(rule: Rule) -> int:
        """Bad examples that the rule matches; none if it matches too many good ones."""
        hit = left & _matches(rule, values, len(bad))
        parts = [bad[hit & part] for part in (prune, ~prune)]
        precise = bool(rule) and all(not len(x) or x.mean() >= least_precision for x in parts)
        return int((bad & hit).sum()) if precise else 0

    while True:
        candidates = []
        for feature in values:
            rule = grown(feature)
            while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
                rule = rule[:-1]
            candidates.append(rule)
        best = max(candidates, key=found, default=())
        if found(best) < least_found:
            return rules
        rules.append(best)
        left &= ~_matches(best, values, len(bad))


def rule_number(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that a row of statistics meets; null for none."""
    out = None
    for number, rule in enumerate(rules, 1):
        condition = F.lit(True)
        for test in rule:
            condition = condition & test.column()
        out = F.when(condition, number) if out is None else out.when(condition, number)
    return F.lit(None).cast("int") if out is None else out.cast("int")


def examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Features and badness of at most ``max_examples`` labelled documents."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    # At most max_examples rows of two numbers, so the broadcast has a fixed size.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = text_statistics(texts, ("doc_id", "quality"))
    rows = measured.select(F.col("row.quality").alias("quality"), *(c.alias(n) for n, c in feature_columns().items())).toPandas()
    return {n: rows[n].to_numpy(float) for n in FEATURES}, rows["quality"].to_numpy() == 0


def base_failed() -> Column:
    """The fixed rules: under 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, rules: list[Rule], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every row's ``keep`` columns in ``row``, counts, ``base_failed``, the first rule met and the verdict ``kept``."""
    return (
        text_statistics(docs, keep)
        .withColumns({"base_failed": base_failed(), "rule": rule_number(rules)})
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document, with rules learned from the labels."""
    docs = read_table(spark, folder, "documents")
    rules = learn_rules(*examples(docs, read_table(spark, folder, "labels")))
    return judge(docs, rules).select("row.doc_id", *COUNTS, "base_failed", "kept", "rule")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    rules = learn_rules(*examples(docs, labels))
    return judge(docs, rules, tuple(docs.columns)).where("kept").select("row.*")
