"""Quality rules: fixed limits, then a decision list learned from labelled documents.

Tasks measure each text. Sequential covering learns which measures mark bad
documents: a rule grows condition by condition on two thirds of a bounded
sample of labelled rows and is pruned on the rest. The rules become one ordered
Spark expression, which decides over every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherline.llm.common import mix, read_table, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that don't begin a character
_UPPER = bytes(range(65, 91))
_MARKS = b"!?.,;:"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks",
            "n_digits", "n_lines")
_STRUCT = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])

# What a rule may look at: measures in proportion to the text.
RATES = {
    "word_length": ("word_chars", "n_words"), "symbols": ("n_symbols", "n_words"), "upper": ("n_upper", "word_chars"),
    "marks": ("n_marks", "n_words"), "digits": ("n_digits", "word_chars"), "repeated": ("n_repeat_words", "n_words"),
    "same_lines": ("n_dup_lines", "n_lines"), "line_words": ("n_words", "n_lines"),
}


def measure_texts(texts: list[bytes]) -> np.ndarray:
    """The measures of each text, a row each in the order of MEASURES."""
    words = [t.split() for t in texts]
    hashes, offsets = word_hashes(words)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    salted = hashes + mix(owner.astype(np.uint64) + np.uint64(1))
    inside = np.flatnonzero(owner[:-2] == owner[2:])
    _, place, count = np.unique(window_hashes(salted, 3)[inside], return_inverse=True, return_counts=True)
    repeated = np.zeros(len(owner), bool)
    for i in range(3):
        repeated[inside[count[place] > 1] + i] = True
    repeats = np.bincount(owner[repeated], minlength=len(texts))
    rows = []
    for text, own, repeat in zip(texts, words, repeats):
        letters = text.translate(None, SPACE + _CONTINUATION)
        lines = [line for line in text.split(b"\n") if line.strip()]
        rows.append((len(own), len(letters), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
                     repeat, len(text) - len(text.translate(None, _UPPER)), len(text) - len(text.translate(None, _MARKS)),
                     len(text) - len(text.translate(None, b"0123456789")), len(lines)))
    return np.array(rows, np.int64).reshape(-1, len(MEASURES))


def _measure(texts: pa.Array) -> pa.Array:
    plain, parts, part, size = texts.cast(pa.binary()), [], [], 0
    for text in plain:
        part.append(text.as_py() or b"")
        size += len(part[-1])
        if size > 1 << 20:
            parts.append(measure_texts(part))
            part, size = [], 0
    table = np.concatenate([*parts, measure_texts(part)])
    return pa.StructArray.from_arrays([pa.array(c) for c in table.T], list(MEASURES))


# Declared nondeterministic so that filters on its result don't run it twice.
measures = F.arrow_udf(_measure, _STRUCT).asNondeterministic()


def rate(name: str) -> Column:
    """A rate next to a struct column ``measures``; 0 where there is nothing to divide by."""
    part, whole = (F.col(f"measures.{c}") for c in RATES[name])
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def base_failed() -> Column:
    """Fewer than 50 words, or over half of the words in three-word runs that repeat."""
    words, repeats = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    return (words < 50) | (100 * repeats > 50 * words)


@dataclass(frozen=True)
class Condition:
    rate: str
    above: bool
    limit: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.rate] > self.limit if self.above else table[self.rate] <= self.limit

    def column(self) -> Column:
        return rate(self.rate) > self.limit if self.above else rate(self.rate) <= self.limit


def _covers(rule: list[Condition], table: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule], initial=True) & np.ones(len(next(iter(table.values()))), bool)


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, steps: int) -> list[Condition]:
    """Add the condition of the greatest information gain until no good document is covered.

    Of conditions that gain nearly as much as the best, the one whose measure
    tells bad from good documents by the widest margin is taken.
    """
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    candidates = [Condition(name, above, float(limit)) for name, values in table.items()
                  for limit in np.unique(np.quantile(values[bad], np.linspace(0, 1, steps))) for above in (True, False)]
    while (~bad & inside).any() and len(rule) < len(RATES):
        before = np.log2((bad & inside).sum() / inside.sum())
        gains = []
        for condition in candidates:
            now = inside & condition.holds(table)
            hits = (bad & now).sum()
            gains.append(hits * (np.log2(hits / now.sum()) - before) if hits else 0.0)
        if max(gains) < 1e-9:
            break

        def margin(condition: Condition) -> float:
            values, covered = table[condition.rate], inside & condition.holds(table)
            good = values[inside & ~bad]
            return abs(np.median(values[covered & bad]) - np.median(good)) / (good.std() + 1e-3)

        rule.append(max((c for c, gain in zip(candidates, gains) if gain >= 0.97 * max(gains)), key=margin))
        inside &= rule[-1].holds(table)
    rule = [c for i, c in enumerate(rule) if (c.rate, c.above) not in [(d.rate, d.above) for d in rule[i + 1:]]]
    return [_centred(i, rule, table, bad) for i in range(len(rule))]


def _centred(i: int, rule: list[Condition], table: dict[str, np.ndarray], bad: np.ndarray) -> Condition:
    """Condition ``i`` with its limit halfway between the bad rows it covers and the nearest good ones outside."""
    condition, values = rule[i], table[rule[i].rate]
    rest = _covers([c for c in rule if c is not condition], table)
    covered, outside = values[rest & bad & condition.holds(table)], values[rest & ~bad & ~condition.holds(table)]
    if not len(covered) or not len(outside):
        return condition
    near = (covered.min() + outside.max()) / 2 if condition.above else (covered.max() + outside.min()) / 2
    return Condition(condition.rate, condition.above, float(near))


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most_rules: int = 20,
                steps: int = 33) -> list[list[Condition]]:
    """Rules that cover bad documents, by sequential covering.

    Each rule grows on two rows of three and drops last conditions as long as
    that serves it on the third. A rule under ``precision`` there ends the
    search; otherwise the rows that it covers are put aside for the next.
    """
    rules: list[list[Condition]] = []
    kept = np.arange(len(bad)) % 3 == 2
    open_rows = np.ones(len(bad), bool)

    def part(rows: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        return {k: v[rows] for k, v in table.items()}, bad[rows]

    while len(rules) < most_rules and (bad & open_rows & ~kept).any():
        rule = _grow(*part(open_rows & ~kept), steps)
        check, check_bad = part(open_rows & kept)

        def worth(length: int) -> float:
            covered = _covers(rule[:length], check)
            hits = (covered & check_bad).sum()
            return (2 * hits - covered.sum()) / max(1, covered.sum())

        if not rule:
            break
        rule = rule[:max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))]
        covered = _covers(rule, check)
        if not covered.any() or (covered & check_bad).sum() < precision * covered.sum():
            break
        rules.append(rule)
        open_rows &= ~_covers(rule, table)
    return rules


def labelled_rates(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Rates and badness of at most ``most_rows`` labelled documents, those of the smallest hashes."""
    sample = (labels.where(F.col("quality").isNotNull()).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"))
              .limit(most_rows))
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # most_rows bounds it
            .select("doc_id", "quality", measures("text").alias("measures"))
            .select("doc_id", "quality", *[rate(r).alias(r) for r in RATES])
            .orderBy(F.xxhash64("doc_id"), *RATES).limit(most_rows).toPandas())
    return {r: rows[r].to_numpy(float) for r in RATES}, rows["quality"].to_numpy() == 0


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list: false at the first rule that covers a document, else true."""
    column = F.when(base_failed(), F.lit(False))
    for rule in rules:
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        column = column.when(holds, F.lit(False))
    return column.otherwise(F.lit(True))


def judge_documents(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """``documents`` with a struct column ``measures`` and a boolean ``kept`` in place of columns of those names.

    Null texts have no words and fail, as do all under 50 words. Rows that
    repeat are judged each. Without labelled rows only the fixed limits count.
    """
    rules = learn_rules(*labelled_rates(documents, labels, most_rows))
    return (documents.drop("measures", "kept").withColumn("measures", measures("text"))
            .withColumn("kept", verdict(rules)))


def good_documents(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """The documents that pass the rules of :func:`judge_documents`, with all columns as they are."""
    rules = learn_rules(*labelled_rates(documents, labels, most_rows))
    return (documents.select(F.struct("*").alias("document"), measures("text").alias("measures"))
            .where(verdict(rules)).select("document.*"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, by the fixed limits and by rules learned from the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = judge_documents(documents, read_table(spark, folder, "labels"))
    return judged.select("doc_id", *[f"measures.{m}" for m in MEASURES], base_failed().alias("base_failed"), "kept")
