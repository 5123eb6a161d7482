"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint keeps the majority bit of its shingle hashes,
so texts that share most shingles differ in few bits. Fingerprints within
``max_bits`` of each other are found through an embedding: the 64 bits are cut
into segments of two, and each segment is replaced by its number of set bits,
written in unary (00, 01, 11). The Manhattan distance between two count
vectors is then the number of bits in which their unary codes differ, and it
never exceeds the distance between the fingerprints themselves.

The join runs on a grid over the count vectors. With the segments dealt into
``max_bits + 2`` groups, two vectors within ``max_bits`` agree exactly in at
least two groups, so every pair of groups is one grid and linked fingerprints
share a cell in at least one. Candidates of a cell pass the Manhattan bound
first and are then verified on the full fingerprints.

Equal fingerprints are merged before the join and a cell reports only the
links needed to hold its members together, so neither a large group of copies
nor a crowded cell produces all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlog.operators.components import connected_components
from roadlog.session import checkpoint_root

HASH_SEED = 42
SEGMENT_BITS = 2
#: Cells up to this size are compared by shifting whole columns at once.
SMALL_CELL = 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of a text as a signed 64-bit number; 0 without words.

    Words are separated by ASCII white space, and A to Z are lower-cased.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = words[at : at + (1 << 16) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """:func:`simhash` of a text column."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def _unary_counts(bits: np.ndarray | Column, shift, even: int):
    """Set bits of each two-bit segment, as a unary code of the same width."""
    high = shift(bits, 1)
    return ((bits | high) & even) | ((bits & high & even) * 2)


def _grids(max_bits: int) -> list[int]:
    """One mask over the unary codes for each pair of segment groups."""
    n_groups = max_bits + 2
    groups = [0] * n_groups
    for segment in range(64 // SEGMENT_BITS):
        groups[segment % n_groups] |= 0b11 << (SEGMENT_BITS * segment)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [signed(a | b) for a, b in combinations(groups, 2)]


EVEN_BITS = 0x5555555555555555


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(src, dst)`` that join all rows of ``prints`` (id, fp; one row a
    fingerprint) whose fingerprints differ in at most ``max_bits`` bits, either
    directly or through each other."""
    shift = lambda c, n: F.shiftrightunsigned(c, n)
    fp = F.col("fp")
    high = shift(fp, 1)
    unary = ((fp.bitwiseOR(high)).bitwiseAND(F.lit(EVEN_BITS))).bitwiseOR(
        F.shiftleft(fp.bitwiseAND(high).bitwiseAND(F.lit(EVEN_BITS)), 1)
    )
    cells = F.array(*[F.xxhash64(F.lit(i), F.col("unary").bitwiseAND(F.lit(m))) for i, m in enumerate(_grids(max_bits))])
    return (
        prints.withColumn("unary", unary)
        .select(F.explode(cells).alias("cell"), "id", "fp")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(lambda batches: _cell_links(batches, max_bits), "src bigint, dst bigint")
        .distinct()
    )


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs within the Manhattan bound whose fingerprints are close too."""
    code = lambda x: _unary_counts(x, np.right_shift, np.uint64(EVEN_BITS))
    within_bound = np.bitwise_count(code(a) ^ code(b)) <= max_bits
    return within_bound & (np.bitwise_count(a ^ b) <= max_bits)


def _cell_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with the same cell."""
    rest: list[np.ndarray] = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)]
    for batch in batches:
        cell, ids, fp = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        cell, ids, fp = (np.concatenate(x) for x in zip(rest, (cell, ids, fp.view(np.uint64))))
        done = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
        rest = [cell[done:], ids[done:], fp[done:]]
        yield from _run_links(cell[:done], ids[:done], fp[:done], max_bits)
    yield from _run_links(*rest, max_bits)


def _run_links(cell, ids, fp, max_bits: int) -> Iterator[pa.RecordBatch]:
    starts = np.flatnonzero(np.diff(cell, prepend=cell[:1] - 1)) if len(cell) else np.empty(0, np.int64)
    sizes = np.diff(starts, append=len(cell))
    found = []
    few = np.repeat(sizes <= SMALL_CELL, sizes)
    c, i, f = cell[few], ids[few], fp[few]
    for step in range(1, int(min(SMALL_CELL, sizes.max(initial=1)))):
        at = np.flatnonzero(c[step:] == c[:-step])
        if not len(at):
            break
        at = at[_near(f[at], f[at + step], max_bits)]
        found.append((i[at], i[at + step]))
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        found += _spanning_links(ids[start : start + size], fp[start : start + size], max_bits)
    if any(len(a) for a, _ in found):
        a, b = (np.concatenate(x) for x in zip(*found))
        yield pa.record_batch([pa.array(a), pa.array(b)], names=["src", "dst"])


def _spanning_links(ids: np.ndarray, fp: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links of a crowded cell: a search from row to row in which each row is
    reached once, so there are fewer links than rows."""
    found = []
    while len(ids):
        queue, ids, fp = [(ids[0], fp[0])], ids[1:], fp[1:]
        while queue and len(ids):
            one, bits = queue.pop()
            near = _near(bits, fp, max_bits)
            if near.any():
                found.append((np.full(int(near.sum()), one), ids[near]))
                queue += zip(ids[near], fp[near])
                ids, fp = ids[~near], fp[~near]
    return found


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row ``(id, fp, component_id)`` per row of ``docs``: its fingerprint
    and the smallest id that chains of near fingerprints lead to.

    Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Rows that repeat an id are kept; rows with a null id get a
    fingerprint, but link nothing and have a null component unless other rows
    have the same fingerprint. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), fingerprint(text_col, shingle_words).alias("fp")).checkpoint()
    prints = rows.where("id is not null").groupBy("fp").agg(F.min("id").alias("id"))
    components = connected_components(links(prints, max_bits))
    classes = prints.join(components, "id", "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return rows.join(classes, "fp", "left").select("id", "fp", "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` with the smallest id of each near-duplicate group,
    one row each. Rows without an id cannot be grouped and all stay."""
    firsts = near_duplicates(docs, id_col, **options).where("id = component_id").select(F.col("id").alias(id_col)).distinct()
    return docs.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).join(firsts, id_col, "left_semi").unionByName(
        docs.where(F.col(id_col).isNull())
    )
