"""Quality rules: counts that describe a text, and a learned decision list.

A decision list is an ordered list of rules. Each rule is a conjunction of
thresholds on statistics and has a verdict; the first rule that holds decides,
and a last verdict serves texts that no rule covers. Lists are learned by
sequential covering: a rule grows by the threshold that gains most information
on two thirds of the labelled rows, is cut back as long as that helps on the
last third, and takes the rows that it covers out of the game. The result is a
Spark conditional expression, with the rule that decided in words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlog.llm.quality import STATISTICS, statistics
from roadlog.llm.words import numbered, repeated_places
from roadlog.session import checkpoint_root

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Words in a row that count as repeated where they occur twice in a text.
PHRASE = 8
#: What a decision list looks at: the shares that each count has of its text,
#: and general statistics that do not depend on its length.
FEATURES = ("symbols", "dup_lines", "repeat_words", *STATISTICS[1:])
_NOT_SYMBOLS = bytes(b for b in range(256) if b not in b"#*$%&|<>")
_SPACE = b" \t\n\v\f\r"
#: Bytes that continue a character of UTF-8.
_INNER = bytes(range(0x80, 0xC0))


def counts(text: bytes | None) -> tuple[int, ...]:
    """The values of :data:`COUNTS`; all 0 for a text without words."""
    words = text.split() if text else []
    if not words:
        return 0, 0, len(text.translate(None, _NOT_SYMBOLS)) if text else 0, 0, 0
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = int(repeated_places(numbered(words), PHRASE).sum()) if len(words) > PHRASE else 0
    return len(words), len(text.translate(None, _SPACE + _INNER)), len(text.translate(None, _NOT_SYMBOLS)), len(lines) - len(set(lines)), repeated


def with_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, the counts and the features of every row's whole text."""
    kinds = [f"{c} bigint" for c in COUNTS] + [f"{f} double" for f in FEATURES]

    @F.pandas_udf(", ".join(kinds))
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n = counts(text)
            shares = n[2] / max(1, n[1]), n[3] / max(1, n[0]), n[4] / max(1, n[0])
            rows.append((*n, *shares, *statistics(text)[1:]))
        found = pd.DataFrame(rows, columns=[*COUNTS, *FEATURES])
        return found.astype({c: "int64" for c in COUNTS} | {f: "float64" for f in FEATURES})

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col).cast("binary")).alias("s")).select("id", "s.*")


class Rule(NamedTuple):
    """Thresholds that all hold, as (feature, whether above, threshold), and
    the verdict on rows that they hold for."""

    terms: tuple[tuple[int, bool, float], ...]
    verdict: bool

    def covers(self, x: np.ndarray) -> np.ndarray:
        held = np.ones(len(x), bool)
        for feature, above, threshold in self.terms:
            held &= x[:, feature] > threshold if above else x[:, feature] <= threshold
        return held

    def column(self) -> Column:
        held = F.lit(True)
        for feature, above, threshold in self.terms:
            value = F.col(FEATURES[feature])
            held = held & (value > threshold if above else value <= threshold)
        return held

    def __str__(self) -> str:
        return " and ".join(f"{FEATURES[f]} {'>' if above else '<='} {threshold:.4g}" for f, above, threshold in self.terms)


class DecisionList(NamedTuple):
    rules: list[Rule]
    otherwise: bool

    def verdict(self) -> Column:
        """Whether to keep a text, and the rule that says so (null if none
        covers it), as a struct over columns of features."""
        answer = lambda keep, rule: F.struct(F.lit(keep).alias("keep"), F.lit(rule).cast("string").alias("rule"))
        out = None
        for rule in self.rules:
            out = (F if out is None else out).when(rule.column(), answer(rule.verdict, str(rule)))
        last = answer(self.otherwise, None)
        return last if out is None else out.otherwise(last)


def _best_term(x: np.ndarray, y: np.ndarray) -> tuple[float, tuple[int, bool, float] | None]:
    """The threshold that gains most information about rows with ``y``."""
    best, found = 0.0, None
    total, hits = len(y), y.sum()
    if not 0 < hits < total:
        return best, found
    before = np.log2(hits / total)
    for feature in range(x.shape[1]):
        order = np.argsort(x[:, feature], kind="stable")
        values, below = x[order, feature], np.cumsum(y[order])
        ends = np.flatnonzero(values[1:] > values[:-1])
        if not len(ends):
            continue
        for above in (False, True):
            p = (hits - below[ends] if above else below[ends]).astype(float)
            n = total - 1 - ends if above else ends + 1
            gain = p * (np.log2(np.maximum(p, 1e-9) / n) - before)
            at = int(gain.argmax())
            if gain[at] > best + 1e-9:
                best, found = gain[at], (feature, above, float((values[ends[at]] + values[ends[at] + 1]) / 2))
    return best, found


def _precision(rule: Rule, x: np.ndarray, y: np.ndarray) -> float:
    """Share of covered rows that the rule is right on, drawn towards a half if
    there are few."""
    held = rule.covers(x)
    return float(((y[held] == rule.verdict).sum() + 1) / (held.sum() + 2))


def _learn_rule(x: np.ndarray, y: np.ndarray, check: np.ndarray, verdict: bool, most_terms: int) -> Rule:
    """Grow a rule on the rows outside ``check`` and prune it on the others."""
    gx, gy, terms = x[~check], y[~check] == verdict, []
    while len(terms) < most_terms:
        _, term = _best_term(gx, gy)
        if term is None:
            break
        terms.append(term)
        held = Rule((term,), verdict).covers(gx)
        gx, gy = gx[held], gy[held]
    shorter = [Rule(tuple(terms[:n]), verdict) for n in range(1, len(terms) + 1)]
    return max(shorter, key=lambda rule: _precision(rule, x[check], y[check]), default=Rule((), verdict))


def learn(x: np.ndarray, y: np.ndarray, most_rules: int = 20, most_terms: int = 4, least_rows: int = 5) -> DecisionList:
    """A decision list for rows of features and their labels.

    Rules state the exceptions, that is the rarer label (on a tie, which texts
    to reject); texts that no rule covers get the commoner one. Rules are added
    until one is wrong on half of the rows that it newly covers, or covers fewer
    than ``least_rows``. Without rows every text is kept.
    """
    common = bool(2 * y.sum() >= len(y))
    rules, check = [], np.arange(len(y)) % 3 == 2
    while len(rules) < most_rules and (y != common).any():
        rule = _learn_rule(x, y, check, not common, most_terms)
        held = rule.covers(x)
        if not rule.terms or held.sum() < least_rows or _precision(rule, x, y) <= 0.5:
            break
        rules.append(rule)
        x, y, check = x[~held], y[~held], check[~held]
    return DecisionList(rules, common)


def fit(labelled: DataFrame, label_col: str = "label", rows_per_label: int = 5_000) -> DecisionList:
    """Learn from rows with features and a label of 0 or 1 (1: to be kept).

    At most ``rows_per_label`` rows of each label are used, the first by a hash
    of their features. Rows without a label are left out.
    """
    order = F.xxhash64(*FEATURES)
    taken = []
    for label in (0, 1):
        rows = labelled.where(F.col(label_col) == label).select(*FEATURES).orderBy(order, *FEATURES).limit(rows_per_label)
        taken.append(rows.toPandas().to_numpy(float).reshape(-1, len(FEATURES)))
    x, y = np.concatenate(taken), np.repeat([False, True], list(map(len, taken)))
    mixed = np.random.default_rng(7).permutation(len(y))
    return learn(x[mixed], y[mixed])


def judge_documents(
    docs: DataFrame, labels: DataFrame, learnable: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    min_words: int = 20, max_repeated: int = 30,
) -> DataFrame:
    """``(id, counts..., base_failed, kept, rule)`` for every row of ``docs``.

    A text fails at once if it has fewer than ``min_words`` words, or if more
    than ``max_repeated`` percent of them lie in phrases that it repeats. All
    others are judged by a decision list learned from the rows of ``labels``
    whose id meets ``learnable`` (a condition on ``id``); ``rule`` says which
    rule decided. Null and empty texts have counts of 0 and fail. Repeated rows
    and null ids are kept; labels of unknown ids are ignored.
    """
    checkpoint_root(docs.sparkSession)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    found = with_counts(docs, id_col, text_col).withColumn("base_failed", failed).checkpoint()
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label is not null")
    verdict = fit(found.where(~F.col("base_failed") & learnable).join(marks, "id")).verdict()
    return found.withColumn("v", verdict).select(
        "id", *COUNTS, "base_failed", (~F.col("base_failed") & F.col("v.keep")).alias("kept"), F.when(~F.col("base_failed"), F.col("v.rule")).alias("rule")
    )
