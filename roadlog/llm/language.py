"""Language identification by sparse multinomial logistic regression.

Texts are described by the TF-IDF weights of their hashed character 1- to
3-grams. The weights are trained with follow-the-regularised-leader, which
keeps per-coordinate learning rates and, through its elastic-net penalty, sets
most weights to zero. A temperature fitted on rows set aside from training
makes the scores match observed accuracy.

Document frequencies cover every learnable row. Only the regression itself is
fitted on a bounded sample of them, whose sparse features go to the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
N_FEATURES = 1 << 16
MAX_GRAM = 3
#: Characters processed at a time, which bounds memory for very long texts.
BLOCK = 1 << 20


@lru_cache(1)
def _letters() -> np.ndarray:
    """Lower-case form of each letter by code point, 32 for anything else."""
    points = np.full(0x110000, 32, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            points[i] = ord(low[0])
    return points


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's hashed n-grams over letters, with runs of other
    characters read as one space; None without a letter."""
    counts, table, tail = np.zeros(N_FEATURES, np.int64), _letters(), np.array([32], np.uint32)
    found = False
    for at in range(0, len(text or ""), BLOCK):
        points = table[np.frombuffer(text[at : at + BLOCK].encode("utf-32-le", "replace"), np.uint32)]
        points = np.concatenate([tail, points])
        keep = points != 32
        found = found or bool(keep.any())
        keep[1:] |= points[:-1] != 32
        keep[0] = True
        points = points[keep]
        hashed = np.zeros(len(points), np.uint32)
        for n in range(MAX_GRAM):
            if len(points) <= n:
                break
            hashed = (hashed[: len(points) - n] * np.uint32(0x9E3779B1) + points[n:] + np.uint32(n)) * np.uint32(0x85EBCA6B)
            counts += np.bincount(hashed >> np.uint32(16), minlength=N_FEATURES)
        tail = points[-1:]
    return counts if found else None


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, total = np.zeros(N_FEATURES, np.int64), 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts = gram_counts(text)
            if counts is not None:
                seen += counts > 0
                total += 1
    slots = np.flatnonzero(seen)
    yield pa.record_batch([pa.array(np.append(slots, -1)), pa.array(np.append(seen[slots], total))], names=["slot", "n"])


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of a text's n-grams, scaled to length 1."""
    slots = np.flatnonzero(counts)
    x = np.log1p(counts[slots]) * idf[slots]
    return slots, x / max(np.sqrt(x @ x), 1e-12)


@dataclass
class LanguageModel:
    labels: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, slots: np.ndarray, x: np.ndarray) -> np.ndarray:
        return x @ self.weights[slots] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest label with its probability; of equal ones the first
        in order. Undetermined with score 0 without a letter."""
        counts = gram_counts(text) if self.labels else None
        if counts is None:
            return UNDETERMINED, 0.0
        p = _softmax(self.logits(*_tf_idf(counts, self.idf)) / self.temperature)
        return self.labels[int(p.argmax())], float(p.max())


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _follow_the_leader(rows, n_labels: int, epochs: int, alpha=0.5, beta=1.0, l1=0.02, l2=0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias after ``epochs`` passes over (slots, x, label) rows.
    The bias is the weight of one more feature that every row has."""
    z, n = np.zeros((N_FEATURES + 1, n_labels)), np.zeros((N_FEATURES + 1, n_labels))

    def solve(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for slots, x, label in rows:
            at, x = np.append(slots, N_FEATURES), np.append(x, 1.0)
            w = solve(at)
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            n_new = n[at] + g * g
            z[at] += g - (np.sqrt(n_new) - np.sqrt(n[at])) / alpha * w
            n[at] = n_new
    w = solve(slice(None))
    return w[:-1], w[-1]


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the set-aside labels are likeliest."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(np.maximum(_softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit(
    rows: DataFrame, text_col: str = "text", label_col: str = "lang", max_rows: int = 4000, epochs: int = 3
) -> LanguageModel:
    """Learn from all rows with a label and a letter in their text.

    About ``max_rows`` of them, chosen by a hash of the text, train the
    regression; every fifth of these is set aside for the temperature. A short
    piece of each sampled text is learned too, so that short texts are scored
    as well as long ones. Without such rows the model has no labels.
    """
    known = rows.where(F.col(label_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label"))
    seen = known.select("text").mapInArrow(_document_frequencies, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = int(seen.loc[seen.slot == -1, "n"].sum())
    seen = seen[seen.slot >= 0]
    frequency = np.zeros(N_FEATURES)
    frequency[seen.slot.to_numpy()] = seen.n
    idf = np.log((1 + total) / (1 + frequency)) + 1
    share = min(1.0, max_rows / max(total, 1))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))

    def features(batches):
        for batch in batches:
            out = []
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                part = zlib.crc32((text or "").encode("utf-8", "replace"))
                start = part % max(1, len(text or "") - 40)
                for piece in (text, (text or "")[start : start + 40]):
                    counts = gram_counts(piece)
                    if counts is not None:
                        slots, x = _tf_idf(counts, idf)
                        out.append((label, part, slots.astype(np.int32).tobytes(), x.astype(np.float32).tobytes()))
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], names=["label", "part", "slots", "x"])

    sample = known.where(chosen).mapInArrow(features, "label string, part bigint, slots binary, x binary").toPandas()
    sample = sample.sort_values(["part", "label", "slots"])
    labels = sorted(sample.label.unique())
    data = [
        (np.frombuffer(s, np.int32), np.frombuffer(x, np.float32).astype(float), labels.index(label), part // 7 % 5 == 0)
        for label, part, s, x in sample.itertuples(index=False)
    ]
    model = LanguageModel(labels, idf, np.zeros((N_FEATURES, len(labels))), np.zeros(len(labels)))
    if labels:
        model.weights, model.bias = _follow_the_leader([d[:3] for d in data if not d[3]], len(labels), epochs)
        aside = [d for d in data if d[3]]
        model.temperature = _temperature(np.array([model.logits(s, x) for s, x, _, _ in aside]), np.array([d[2] for d in aside], int))
    return model


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` for every row, from its whole text. Texts that
    are null or have no letter are undetermined with score 0, as is every text
    under a model without labels. Repeated rows and null ids are kept."""

    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("p")).select("id", "p.*")
