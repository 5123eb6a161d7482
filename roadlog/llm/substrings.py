"""Removal of word passages that occur more than once in a corpus.

A window is a run of consecutive words. Every word covered by a window whose
words also stand anywhere else is removed, so any repeated passage of at least
the window's length goes, wherever it starts.

Two scans keep the exchange small. The first reduces each document to anchors:
in every window, the 8-word phrase with the least hash. Equal windows have
equal anchors, so a window whose anchor occurs once in the corpus is unique.
The second scan hashes the remaining windows and deals them into buckets by
hash, where equal ones meet. Windows that meet before the exchange, within
some hundred documents, are settled there: they travel as stretches, and one of
each kind is sent on, so a passage that millions of documents share costs its
bucket few entries.

The repeated anchors travel to the second scan as a bitmap of fixed size. It
can let unique windows through, which the buckets then settle, but never stops
a repeated one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlog.llm.words import word_hashes

PHRASE_WORDS = 8
BITMAP_BITS = 27
#: Anchors for each bucket of the second exchange, about 10 MB of windows.
BUCKET_ANCHORS = 50_000
#: Windows held in memory together before they are sent on, 20 MB.
HELD_WINDOWS = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD = re.compile(rb"[^ \t-\r]+")
_WINDOW = np.dtype([("hash", "u8"), ("doc", "i8"), ("start", "i4")])
_STRETCH = np.dtype([("doc", "i8"), ("first", "i4"), ("last", "i4")])
#: Start of a window that only tells its bucket that the window occurs.
NO_START = -1


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` word hashes, one for each start."""
    n = len(hashes)
    if n < size:
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, n)[:n])])
        out = (sums[size:] - sums[:-size]) * _powers(_INVERSE, n)[: n - size + 1]
        out = (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return out ^ (out >> np.uint64(29))


def _sliding(values: np.ndarray, size: int, least) -> np.ndarray:
    """``least`` (minimum or maximum) of every run of ``size`` values."""
    span = 1
    while span * 2 <= size:
        values, span = least(values[:-span], values[span:]), span * 2
    rest = size - span
    return least(values[: len(values) - rest], values[rest:]) if rest else values


def window_anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The least phrase hash in each window, and the phrase hashes that are
    the least of some window, one for each place."""
    phrases = run_hashes(hashes, PHRASE_WORDS)
    size = window - PHRASE_WORDS + 1
    if len(phrases) < size:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    least = _sliding(phrases, size, np.minimum)
    around = np.concatenate([np.zeros(size - 1, np.uint64), least, np.zeros(size - 1, np.uint64)])
    return least, phrases[_sliding(around, size, np.maximum) == phrases]


def _values(column: pa.Array) -> Iterator:
    """A column's values, of which only one is held at a time."""
    return (x.as_py() for x in column)


def _anchors(batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [window_anchors(word_hashes(t.split()), window)[1] for t in _values(batch.column(0)) if t]
        if found:
            yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64))], names=["anchor"])


def _stretches(windows: np.ndarray) -> np.ndarray:
    """Windows, in the order of their starts within each document, as stretches
    of consecutive starts."""
    step = np.diff(windows["start"])
    first = np.flatnonzero(np.append(True, (np.diff(windows["doc"]) != 0) | (step > 1) | (step < 0))[: len(windows)])
    out = np.empty(len(first), _STRETCH)
    out["doc"], out["first"] = windows["doc"][first], windows["start"][first]
    out["last"] = windows["start"][np.append(first[1:], len(windows))[: len(first)] - 1]
    return out


def _equal_neighbours(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each of some sorted hashes equals the one before, and after, it."""
    same = hashes[1:] == hashes[:-1]
    return np.append(False, same)[: len(hashes)], np.append(same, False)[: len(hashes)]


def _dealt(windows: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row for each bucket with its windows, and one with the stretches of
    those that meet here."""
    anywhere = int(windows["doc"][0]) % buckets
    order = np.argsort(windows["hash"], kind="stable")
    before, after = _equal_neighbours(windows["hash"][order])
    settled = np.empty(len(windows), bool)
    settled[order] = before | after
    witnesses = windows[order[before & ~after]]
    witnesses["start"] = NO_START
    stretches = _stretches(windows[settled])
    windows = np.concatenate([windows[~settled], witnesses])
    home = windows["hash"] % np.uint64(buckets)
    order = np.argsort(home, kind="stable")
    windows, home = windows[order], home[order]
    cuts = np.flatnonzero(np.diff(home)) + 1
    parts = [p.tobytes() for p in np.split(windows, cuts)]
    return pa.record_batch(
        [
            pa.array([*home[np.append(0, cuts)].tolist(), anywhere], pa.int64()),
            pa.array([*parts, b""], pa.binary()),
            pa.array([*[b""] * len(parts), stretches.tobytes()], pa.binary()),
        ],
        names=["bucket", "windows", "stretches"],
    )


def _bucketed(batches, window: int, bitmap: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Windows with a repeated anchor, dealt into buckets."""
    held, n = [], 0
    for batch in batches:
        for doc, text in zip(*map(_values, batch.columns)):
            hashes = word_hashes(text.split() if text else [])
            least, _ = window_anchors(hashes, window)
            slot = least >> np.uint64(64 - BITMAP_BITS)
            starts = np.flatnonzero(bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
            if not len(starts):
                continue
            found = np.empty(len(starts), _WINDOW)
            found["hash"], found["doc"], found["start"] = run_hashes(hashes, window)[starts], doc, starts
            held.append(found)
            n += len(found)
            if n >= HELD_WINDOWS:
                yield _dealt(np.concatenate(held), buckets)
                held, n = [], 0
    if held:
        yield _dealt(np.concatenate(held), buckets)


def _met(windows: np.ndarray) -> np.ndarray:
    """Stretches of the repeated windows in a bucket."""
    windows = windows[np.argsort(windows["hash"], kind="stable")]
    before, after = _equal_neighbours(windows["hash"])
    repeated = windows[(before | after) & (windows["start"] != NO_START)]
    return _stretches(repeated[np.lexsort((repeated["start"], repeated["doc"]))])


def _buckets(batches) -> Iterator[pa.RecordBatch]:
    """Stretches of all repeated windows, from rows sorted by bucket."""
    table = lambda x: pa.record_batch([pa.array(x[c]) for c in _STRETCH.names], names=[*_STRETCH.names])
    now, held = None, []
    for batch in batches:
        for bucket, windows, stretches in zip(*map(_values, batch.columns)):
            if stretches:
                yield table(np.frombuffer(stretches, _STRETCH))
            if bucket != now and held:
                yield table(_met(np.frombuffer(b"".join(held), _WINDOW)))
                held = []
            now = bucket
            held.append(windows)
    if held:
        yield table(_met(np.frombuffer(b"".join(held), _WINDOW)))


def _row_key(id_col: str, text_col: str) -> Column:
    """Rows with equal keys have equal texts, so they have equal results."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def repeated_windows(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``(doc, first, last)``: stretches of starts of repeated windows, by the
    key of their row."""
    anchors = docs.select(F.col(text_col).cast("binary")).mapInArrow(lambda b: _anchors(b, window), "anchor bigint")
    counts = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    slot = F.shiftrightunsigned("anchor", 64 - BITMAP_BITS)
    bits = counts.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.when(F.col("n") > 1, F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - BITMAP_BITS}) & 63 as int))")).otherwise(F.lit(0))).alias("bits"),
        F.sum("n").alias("n"),
    )
    # Words of the bitmap without a repeated anchor only count: one row for all.
    words = bits.groupBy(F.when(F.col("bits") != 0, F.col("at")).alias("at")).agg(F.max("bits").alias("bits"), F.sum("n").alias("n")).toArrow()
    filled = words.filter(words["at"].is_valid())
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    buckets = 64 + sum(words["n"].to_pylist()) // BUCKET_ANCHORS
    return (
        docs.select(_row_key(id_col, text_col), F.col(text_col).cast("binary"))
        .mapInArrow(lambda b: _bucketed(b, window, bitmap, buckets), "bucket bigint, windows binary, stretches binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_buckets, "doc bigint, first int, last int")
    )


def _cut(text: bytes | None, spans, window: int) -> tuple[int, int, bytes]:
    """Number of words, number removed, and the text without them. White space
    before a removed word goes with it."""
    if not len(spans if spans is not None else ()):
        return len((text or b"").split()), 0, text or b""
    words = [m.span() for m in _WORD.finditer(text)]
    gone = np.zeros(len(words) + 1, np.int64)
    for span in spans:
        gone[span["first"]] += 1
        gone[span["last"] + window] -= 1
    kept = np.cumsum(gone)[:-1] == 0
    ends = [0, *(b for _, b in words)]
    return len(words), int((~kept).sum()), b"".join(text[ends[i] : ends[i + 1]] for i in np.flatnonzero(kept)).lstrip()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """``docs`` without its repeated passages, with the added columns
    ``n_words`` (before) and ``n_removed``.

    Repeats within one document count, and so do those between repeated rows,
    which lose everything they share. All rows and columns stay. A null text
    has no words and becomes empty; a document may end up empty.
    """

    @F.pandas_udf("text string, n_words bigint, n_removed bigint")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [_cut(t, s, window) for t, s in zip(texts, spans)]
        return pd.DataFrame([(t.decode("utf-8", "replace"), n, r) for n, r, t in rows], columns=["text", "n_words", "n_removed"])

    spans = repeated_windows(docs, id_col, text_col, window).groupBy(F.col("doc").alias("_doc")).agg(
        F.collect_set(F.struct("first", "last")).alias("_spans")
    )
    joined = docs.withColumn("_doc", _row_key(id_col, text_col)).join(spans, "_doc", "left")
    done = joined.withColumn("_cut", cut(F.col(text_col).cast("binary"), F.col("_spans")))
    others = [F.col("_cut.text").alias(c) if c == text_col else F.col(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return done.select(*others, "_cut.n_words", "_cut.n_removed")
