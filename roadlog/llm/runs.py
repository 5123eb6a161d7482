"""Periodic runs: stretches of a text in which a phrase repeats back to back.

A run is a longest possible stretch of words with a smallest period: words that
many places apart are equal, and the period fits into the stretch at least
twice. Every run holds a Lyndon word of its period's length that cannot be
extended, under some order of the words or under the reverse of that order. So
runs are found in three steps:

1. The first phase of Baier's suffix sorter groups the places of a text by the
   longest Lyndon word that starts there. The length that a group stands for is
   its places' entry in the Lyndon array. This is done under both orders.
2. Each place and its Lyndon word suggest a run. Two longest common extensions,
   to the right and to the left, tell how far the period holds.
3. Stretches that the period fills twice are runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlog.llm.words import numbered, repeated_places

#: Texts that a task looks at together.
ROWS_AT_ONCE = 500


def lyndon_array(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Groups are visited from the highest to the lowest. Each place of a group
    points to the nearest place before it that is in a lower group; the Lyndon
    word there grows by that of the visited group, once for each pointer, and
    the place moves to a new group just above its old one.
    """
    n = len(letters)
    found, before = [0] * n, list(range(-1, n - 1))
    alphabet = {letter: g for g, letter in enumerate(sorted(set(letters)), 1)}
    group = [alphabet[letter] for letter in letters]
    top = len(alphabet)
    # Group 0 lies below and group ``top + 1`` above all others.
    places: list[list[int]] = [[] for _ in range(top + 2)]
    for i, g in enumerate(group):
        places[g].append(i)
    length, lower, higher = [1] * (top + 2), list(range(-1, top + 1)), list(range(1, top + 3))
    g = top
    while g:
        here, size = [i for i in places[g] if group[i] == g], length[g]
        for i in here:
            found[i] = size
        pointers: dict[int, int] = {}
        for i in here:
            j = before[i]
            while j >= 0 and found[j]:
                j = before[j]
            # Shorten the way for later visits.
            while i > j and before[i] != j:
                before[i], i = j, before[i]
            if j >= 0:
                pointers[j] = pointers.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in pointers.items():
            moved.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moved, reverse=True):
            new, above = len(places), higher[old]
            places.append(moved[times, old])
            for j in places[new]:
                group[j] = new
            length.append(length[old] + times * size)
            lower.append(old)
            higher.append(above)
            higher[old] = lower[above] = new
        places[g] = []
        g = lower[g]
    return found


class Extensions:
    """Longest common extensions of places in a sequence, exact and for many
    places at once. Blocks of 1, 2, 4, ... letters are numbered so that equal
    ones have equal numbers."""

    def __init__(self, letters: np.ndarray):
        self.n, self.blocks = len(letters), [letters]
        while (half := 1 << len(self.blocks) - 1) * 2 <= self.n:
            last = self.blocks[-1].astype(np.int64)
            names, numbers = np.unique((last[:-half] << 32) | last[half:], return_inverse=True)
            if len(names) == len(numbers):
                break
            self.blocks.append(numbers)

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal letters from ``a`` and from ``b > a`` on."""
        size = np.zeros(len(a), np.int64)
        for k in range(len(self.blocks) - 1, -1, -1):
            # At the longest blocks a place may go on several times.
            while True:
                at = np.flatnonzero(b + size + (1 << k) <= self.n)
                at = at[self.blocks[k][(a + size)[at]] == self.blocks[k][(b + size)[at]]]
                size[at] += 1 << k
                if k < len(self.blocks) - 1 or not len(at):
                    break
        return size

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal letters before ``a`` and before ``b > a``."""
        size = np.zeros(len(a), np.int64)
        for k in range(len(self.blocks) - 1, -1, -1):
            while True:
                at = np.flatnonzero(a - size >= 1 << k)
                at = at[self.blocks[k][(a - size)[at] - (1 << k)] == self.blocks[k][(b - size)[at] - (1 << k)]]
                size[at] += 1 << k
                if k < len(self.blocks) - 1 or not len(at):
                    break
        return size


def runs_of(letters: np.ndarray) -> np.ndarray:
    """Rows of (start, length, period), in this order, for every run."""
    n, found = len(letters), []
    common = Extensions(letters)
    for order in (letters, -letters):
        period = np.array(lyndon_array(order.tolist()), np.int64)
        start = np.flatnonzero(np.arange(n) + period < n)
        period = period[start]
        right, left = common.right(start, start + period), common.left(start, start + period)
        runs = np.stack([start - left, left + period + right, period], 1)
        found.append(runs[left + right >= period])
    return np.unique(np.concatenate(found), axis=0)


def word_runs(words: list[bytes], min_words: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_words`` words.

    In such a run, every word lies in a phrase of half that length that occurs
    twice in the run. Words outside all phrases that repeat are therefore cut
    out first; what is left falls into pieces with a mark of its own between
    any two, which no run can cross.
    """
    letters = numbered(words)
    keep = repeated_places(letters, max(1, min_words // 2))
    if not keep.any():
        return []
    marks = np.flatnonzero(~keep[1:] & keep[:-1]) + 1
    letters[marks] = len(words) + np.arange(len(marks))
    keep[marks] = True
    places = np.flatnonzero(keep)
    runs = runs_of(letters[places])
    runs = runs[runs[:, 1] >= min_words]
    runs[:, 0] = places[runs[:, 0]]
    return [tuple(run) for run in runs.tolist()]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that only repeat a run's first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def find_runs(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, runs, collapsed)`` for every row of ``docs``.

    ``runs`` holds start (word number from 0), length and period of every run of
    at least ``min_words`` words in the whole text, ordered by start and period.
    ``collapsed`` is the text with every run cut down to its first period, words
    joined by one space. A null or empty text has no words and no runs. Repeated
    rows and null ids are kept; other columns of ``docs`` are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def of(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, texts = batch.slice(at, ROWS_AT_ONCE).columns
                words = [(t or b"").split() for t in texts.to_pylist()]
                runs = [word_runs(w, min_words) for w in words]
                named = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
                kept = [b" ".join(collapse(w, r)).decode("utf-8", "replace") for w, r in zip(words, runs)]
                yield pa.record_batch(
                    [ids, pa.array(map(len, words), pa.int64()), pa.array(named, run), pa.array(kept, pa.string())],
                    names=["id", "n_words", "runs", "collapsed"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(of, f"id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
