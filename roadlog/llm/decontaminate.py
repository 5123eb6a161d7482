"""Benchmark passages inside training documents, by spaced-seed hashing.

A seed hashes only some of the words under a mask, so a substituted word at an
ignored position does not break it. The masks below were chosen so that any 16
aligned words with up to three substitutions are hit by at least one seed.
Seeds of the test items and of the documents are joined on their hash, and the
words around each hit are compared one by one: an overlap counts if 13 of 16
aligned words are equal. Items of fewer than 16 words are also sought as whole
phrases, in which three of 16 words may differ in proportion, so one of six to
ten; those under five words are too common to be evidence and match nothing. In
scripts written without spaces every character is a word.

Documents produce a seed at every word. A bitmap of the test seeds, whose size
does not depend on either table, drops nearly all of them before the shuffle;
what it lets through by chance is removed by the join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlog.llm.words import plain_words, word_hashes

WINDOW = 16
MIN_EQUAL = 13
MIN_ITEM_WORDS = 5
#: Words read at 1, ignored at 0.
MASKS = ("1110010111", "11110111", "110010001111", "111010010011", "1111111")
BITMAP_BITS = 24
#: Words compared around a hit: those of every window that holds its first word.
REACH = 2 * WINDOW - 1

#: UTF-8 characters of scripts without spaces (Thai to Myanmar, Khmer, Chinese
#: and Japanese).
_UNSPACED = re.compile(
    rb"(?:\xe0[\xb8-\xbf]|\xe1[\x80\x81\x9e\x9f]|[\xe3-\xe9][\x80-\xbf]|\xef[\xa4-\xab])[\x80-\xbf]|\xf0[\xa0-\xbf][\x80-\xbf]{2}"
)
#: Quickly tells most texts without such characters.
_LEADS = re.compile(rb"[\xe0\xe1\xe3-\xe9\xef\xf0]")
#: Punctuation in these scripts.
_SIGNS = re.compile(rb"\xe3\x80[\x80-\x84\x88-\xbf]|\xef\xbc[\x81-\x8f\x9a-\xa0]|\xef\xbd[\xa1-\xa4]")

_HIT = "hash bigint, id bigint, at int, n_words int, around binary"


def _words(text: bytes | None) -> list[bytes]:
    if text and _LEADS.search(text):
        text = _UNSPACED.sub(rb" \g<0> ", _SIGNS.sub(b" ", text))
    return plain_words(text)


def _may_differ(n_words):
    """Words of a short item that may be substituted."""
    return n_words * (WINDOW - MIN_EQUAL) // WINDOW


def _phrase_masks(n: int) -> list[str]:
    """Masks over a whole item of ``n`` words, one of which survives as many
    substitutions as may occur: each ignores that many of a few equal parts.
    With one word less than a window, ``MASKS`` already survive them."""
    k = _may_differ(n)
    if not k or n == WINDOW - 1:
        return ["1" * n]
    part = [i * (k + 2) // n for i in range(n)]
    return ["".join("01"[p not in ignored] for p in part) for ignored in combinations(range(k + 2), k)]


def _seeds(hashes: np.ndarray, masks: tuple[str, ...]) -> Iterator[np.ndarray]:
    """For each mask, the seed that starts at each word, while it fits."""
    with np.errstate(over="ignore"):
        for mask in masks:
            n = max(0, len(hashes) - len(mask) + 1)
            seed = np.full(n, len(mask) * 0x9E3779B97F4A7C15 % (1 << 64), np.uint64)
            for i, read in enumerate(mask):
                if read == "1":
                    seed = (seed ^ hashes[i : i + n]) * np.uint64(0xD6E8FEB86659FD93)
                    seed ^= seed >> np.uint64(32)
            yield seed


def _hits(batches, short_lengths, padding: int, bitmap: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Seeds of (id, text) rows with the words around them; with a bitmap, only
    the seeds that it holds."""
    for batch in batches:
        out: list[tuple] = []
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            hashes = word_hashes(_words(text))
            padded = None
            masks = MASKS + tuple(m for n in short_lengths if bitmap is not None or n == len(hashes) for m in _phrase_masks(n))
            for seed in _seeds(hashes, masks):
                slot = seed >> np.uint64(64 - BITMAP_BITS)
                at = np.arange(len(seed)) if bitmap is None else np.flatnonzero(bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                if len(at) and padded is None:
                    edge = np.full(WINDOW, padding, np.uint64)
                    padded = np.concatenate([edge[1:], hashes, edge])
                out += [(int(h), id_, i, len(hashes), padded[i : i + REACH].tobytes()) for h, i in zip(seed[at].view(np.int64), at.tolist())]
            if len(out) >= 10_000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["hash", "id", "at", "n_words", "around"])


def _verified(batches) -> Iterator[pa.RecordBatch]:
    """Hits in which enough aligned words are equal, with the extent of them."""
    for batch in batches:
        if not batch.num_rows:
            continue
        doc_id, item_id, at, item_at, n_words = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
        ours, theirs = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint64).reshape(-1, REACH) for i in (5, 6))
        equal = ours == theirs
        total = np.pad(np.cumsum(equal, axis=1), ((0, 0), (1, 0)))
        good = total[:, WINDOW:] - total[:, :-WINDOW] >= np.where(n_words < WINDOW, n_words - _may_differ(n_words), MIN_EQUAL)[:, None]
        inside = np.zeros_like(equal)
        for start in range(WINDOW):
            inside[:, start : start + WINDOW] |= good[:, start : start + 1]
        inside &= equal
        ok = inside.any(axis=1)
        first, last = inside.argmax(axis=1), REACH - 1 - inside[:, ::-1].argmax(axis=1)
        base = at - (WINDOW - 1)
        yield pa.record_batch(
            [pa.array(x[ok]) for x in (doc_id, item_id, at - item_at, n_words, (base + first).astype(np.int32), (base + last).astype(np.int32))],
            names=["doc_id", "item_id", "shift", "item_words", "first_word", "last_word"],
        )


def overlaps(
    docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    test_id_col: str = "item_id", test_text_col: str = "text",
) -> DataFrame:
    """One row per document and test item that share a passage: ``doc_id,
    item_id, first_word, last_word`` (the document's words it covers, from 0)
    and ``covered`` (the share of the item's length, 0 to 1).

    Ids are integers. Null texts hold no words, so they and an empty table on
    either side give no rows; repeated rows add none; rows without an id are
    left out. Of several shared passages the longest is reported.
    """
    binary = lambda df, i, t: df.where(F.col(i).isNotNull()).select(F.col(i).cast("bigint"), F.col(t).cast("binary"))
    every_length = tuple(range(MIN_ITEM_WORDS, WINDOW))
    items = binary(tests, test_id_col, test_text_col).mapInArrow(lambda b: _hits(b, every_length, 1, None), _HIT)
    lengths = tuple(r[0] for r in items.where(f"n_words < {WINDOW}").select("n_words").distinct().collect())
    bitmap = _bitmap(items)
    found = binary(docs, id_col, text_col).mapInArrow(lambda b: _hits(b, lengths, 0, bitmap), _HIT)
    pairs = found.alias("d").join(items.alias("t"), "hash").select(
        "d.id", F.col("t.id").alias("item_id"), "d.at", F.col("t.at").alias("item_at"), "t.n_words", "d.around", F.col("t.around").alias("item_around")
    )
    checked = pairs.mapInArrow(
        _verified, "doc_id bigint, item_id bigint, shift int, item_words int, first_word int, last_word int"
    )
    runs = checked.groupBy("doc_id", "item_id", "shift").agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"), F.max("item_words").alias("item_words")
    )
    length = F.col("last_word") - F.col("first_word") + 1
    longest = F.max(F.struct(length.alias("n"), -F.col("first_word"), "first_word", "last_word", "item_words")).alias("m")
    return runs.groupBy("doc_id", "item_id").agg(longest).select(
        "doc_id", "item_id", "m.first_word", "m.last_word",
        F.least(F.lit(1.0), F.col("m.n") / F.col("m.item_words")).alias("covered"),
    )


def _bitmap(items: DataFrame) -> np.ndarray:
    """Bit ``h`` is set if a test seed starts with the bits ``h``."""
    slot = F.shiftrightunsigned("hash", 64 - BITMAP_BITS)
    bytes_ = items.groupBy(F.shiftright(slot, 3).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(hash, {64 - BITMAP_BITS}) & 7 as int))")).alias("bits")
    ).toPandas()
    out = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    out[bytes_["at"].to_numpy(np.int64)] = bytes_["bits"].to_numpy(np.uint8)
    return out


def clean_documents(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that share a passage with a test item."""
    leaked = overlaps(docs, tests, id_col, **options).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(leaked, id_col, "left_anti").select(*docs.columns)
