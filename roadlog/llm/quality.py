"""Text quality by a sparse ensemble of rules.

A few statistics describe each text. Small trees grown on labelled rows
suggest rules: every path from a root is a conjunction of thresholds on the
statistics. A logistic regression with a lasso penalty keeps the few rules
that matter, and these are compiled into one Spark column expression.
"""

from __future__ import annotations

from collections import Counter
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlog.session import checkpoint_root

STATISTICS = (
    "n_words", "word_length", "distinct_words", "commonest_word", "repeated_neighbours", "distinct_lines",
    "upper", "digits", "signs", "marks", "stops",
)
_CLASS = {
    "upper": [*range(65, 91)],
    "lower": [*range(97, 123)],
    "digits": [*range(48, 58)],
    "stops": [*b".,"],
    "marks": [*b"!?|:;"],
    "signs": [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,!?|:;'\"()-@+=/_"],
}


def statistics(text: bytes | None) -> tuple[float, ...]:
    """The values of :data:`STATISTICS`; all 0 for a text without words.

    Shares of characters are taken of the bytes that are not white space."""
    words = text.split() if text else []
    if not words:
        return (0.0,) * len(STATISTICS)
    n, counts = len(words), Counter(words)
    chars = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = sum(map(len, words))
    share = {k: float(chars[v].sum()) / size for k, v in _CLASS.items()}
    cased = share["upper"] + share["lower"]
    lines = [line for line in text.splitlines() if line.strip()]
    return (
        log(n), size / n, len(counts) / n, max(counts.values()) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(lines)) / len(lines), share["upper"] / cased if cased else 0.0, share["digits"], share["signs"], share["marks"], share["stops"],
    )


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the statistics of every row's whole text."""

    @F.pandas_udf(", ".join(f"{s} double" for s in STATISTICS))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=STATISTICS, dtype=float)

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col).cast("binary")).alias("s")).select("id", "s.*")


class Rule(NamedTuple):
    """Thresholds that all hold: (statistic, whether above, threshold)."""

    terms: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        out = F.lit(True)
        for name, above, threshold in self.terms:
            out = out & (F.col(name) > threshold if above else F.col(name) <= threshold)
        return out.cast("double")


class RuleModel(NamedTuple):
    rules: list[tuple[float, Rule]]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1 as an expression over the statistics."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.lit(weight) * rule.column()
        return 1 / (1 + F.exp(-total))


def _paths(node, terms: tuple = ()) -> list[Rule]:
    """A rule for each node below the root."""
    found = [Rule(terms)] if terms else []
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], float(split.threshold())
        found += _paths(node.leftChild(), (*terms, (name, False, threshold)))
        found += _paths(node.rightChild(), (*terms, (name, True, threshold)))
    return found


def fit(labelled: DataFrame, label_col: str = "label", max_rows: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Learn from rows with the statistics and a label of 0 or 1.

    At most about ``max_rows`` rows are used, chosen by a hash of their
    statistics. Rows without a label are left out. If only one label occurs,
    every text scores near it; without any label every text scores a half.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("double").alias("label"), *STATISTICS)
    total = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(total) < 2:
        return RuleModel([], {(): 0.0, (0.0,): -5.0, (1.0,): 5.0}[tuple(total)])
    share = min(1.0, max_rows / sum(total.values()))
    rows = rows.where(F.pmod(F.xxhash64(*STATISTICS), F.lit(1 << 20)) < int(share * (1 << 20))).checkpoint()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird", subsamplingRate=0.7).fit(
        VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    )
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode())})
    if not rules:
        return RuleModel([], log(total[1.0] / total[0.0]))
    names = [f"rule_{i}" for i in range(len(rules))]
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(
            rows.select("label", *[rule.column().alias(n) for n, rule in zip(names, rules)])
        )
    )
    return RuleModel([(float(w), r) for w, r in zip(lasso.coefficients, rules) if w], float(lasso.intercept))


def score_documents(
    docs: DataFrame, labels: DataFrame, learnable: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """``(id, score)`` for every row of ``docs``, learned from the rows of
    ``labels`` whose id meets ``learnable`` (a condition on ``id``).

    Every text gets a score between 0 and 1, null and empty ones too. Repeated
    rows and null ids are kept; labels of unknown ids are ignored.
    """
    checkpoint_root(docs.sparkSession)
    stats = with_statistics(docs, id_col, text_col).checkpoint()
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label is not null")
    model = fit(stats.where(learnable).join(marks, "id"))
    return stats.select("id", model.score().alias("score"))
