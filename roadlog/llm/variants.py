"""Spelling variants: words that differ by one letter from a commoner word.

Words that are near each other are found through a gram index whose grams have
different lengths. A dictionary holds the grams that more than a few words
share. At each place of a word the index takes the shortest gram that is not in
the dictionary, so common beginnings are extended until they are rare. Words
are read as rings: after the last letter come a mark and the first letter
again. So even the gram behind an edit close to the end can grow long.

An edit changes only the grams that reach over it. The greatest number of them,
over all places for the edit, is a word's bound: of any ``bound + 1`` of its
grams, a near word has at least one. Merging the lists of the rarest
``bound + 1`` grams of each word therefore finds every pair of near words. All
pairs found are verified by their edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from math import ceil, log, log2

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlog.session import checkpoint_root

#: Letters of the words: A-Z, a-z and U+00C0 to U+00FF.
LETTER = "[A-Za-zÀ-ÿ]"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Stands between the last and the first letter of a word.
MARK = "|"
#: Shortest gram of the index, and from where grams do not grow any longer.
SHORTEST, LONGEST = 4, 12
#: A gram grows if more words than this share it ...
SHARED_BY = 16
#: ... and more than so great a part of all grams are equal to it, which keeps
#: the dictionary below ``MOST_GRAMS`` entries for each length.
MOST_GRAMS = 50_000
#: Rows that a task unpacks together, and different pieces that it counts
#: before it hands the counts on.
ROWS_AT_ONCE, COUNTED_AT_ONCE = 200, 100_000


def lower_ascii(text: bytes) -> str:
    """The text with A-Z in lower case and all other letters as they are."""
    return text.translate(_LOWER).decode("utf-8", "replace")


def _count(column: DataFrame, pieces_of: Callable[[bytes | str], list[str]]) -> DataFrame:
    """``(piece, n)``: how often each piece occurs in the values of a column.
    Tasks add up their own rows first, in bounded memory, so that a piece that is
    everywhere does not send a row for each place."""

    def of(batches):
        counts: Counter[str] = Counter()
        pack = lambda: pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["piece", "n"])
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                for value in batch.column(0).slice(at, ROWS_AT_ONCE).to_pylist():
                    if value:
                        counts.update(pieces_of(value))
                if len(counts) > COUNTED_AT_ONCE:
                    yield pack()
                    counts.clear()
        yield pack()

    return column.mapInArrow(of, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)``: the words of all texts with at least ``min_letters``
    letters and ``min_count`` occurrences."""
    long_run = re.compile(f"{LETTER}{{{min_letters},}}")
    counts = _count(docs.select(F.col(text_col).cast("binary")), lambda text: long_run.findall(lower_ascii(text)))
    return counts.where(F.col("n") >= min_count).withColumnRenamed("piece", "word")


def common_grams(words: DataFrame) -> set[str]:
    """The gram dictionary of a table of distinct words. Grams of each length
    hold fewer than :data:`MOST_GRAMS` entries, whatever the number of words."""

    def grams(word: str) -> list[str]:
        ring, places = word + MARK + word, range(len(word) + 1)
        return [ring[at : at + size] for size in range(SHORTEST, min(len(word), LONGEST - 1) + 1) for at in places]

    letters = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    found = _count(words.select("word"), grams).where(F.col("n") > max(SHARED_BY, letters / MOST_GRAMS))
    return {row.piece for row in found.select("piece").toLocalIterator()}


def rarest_grams(word: str, longest: int, common: set[str]) -> list[str]:
    """The grams of a word under which it is listed: one more than an edit can
    change. Rare grams come before those of the dictionary."""
    ring, places = (word + MARK) * 2, len(word) + 1
    grams, reach = set(), [0] * (2 * places)
    for at in range(places):
        size = SHORTEST
        while size < longest and ring[at : at + size] in common:
            size += 1
        grams.add(ring[at : at + size])
        reach[at] += 1
        reach[at + size] -= 1
    over, level = [], 0
    for change in reach:
        over.append(level := level + change)
    bound = max(a + b for a, b in zip(over[:places], over[places:]))
    return sorted(grams, key=lambda g: (g in common, xxhash.xxh32_intdigest(g), g))[: bound + 1]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, other)`` for all words of a table of distinct words that differ
    by exactly one inserted, deleted or replaced letter, in both directions.

    Words need at least :data:`SHORTEST` + 1 letters. Pairs are sought for each
    length of the shorter word by itself, with grams up to that length.
    """
    common = words.sparkSession.sparkContext.broadcast(common_grams(words))

    @F.pandas_udf("array<struct<size: int, gram: string>>")
    def listed(column: pd.Series) -> pd.Series:
        return pd.Series([
            [{"size": size, "gram": gram} for size in (len(word) - 1, len(word)) for gram in rarest_grams(word, min(size, LONGEST), common.value)]
            for word in column
        ], dtype=object)

    entries = words.select("word", F.explode(listed("word")).alias("e")).select("word", "e.*")
    a, b = entries.alias("a"), entries.alias("b")
    meet = (F.col("a.size") == F.col("b.size")) & (F.col("a.gram") == F.col("b.gram"))
    # Both words have the length that the pair is sought for, or ``a`` one letter more.
    more = F.length("a.word") + F.length("b.word") - F.col("a.size") - F.col("b.size")
    once = (F.length("a.word") > F.length("b.word")) | (F.length("a.word") == F.length("b.word")) & (F.col("a.word") < F.col("b.word"))
    pairs = a.join(b, meet & once & (more <= 1) & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = pairs.select(F.col("a.word").alias("word"), F.col("b.word").alias("other")).distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))).alias("p")).select("p.*")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for every word of the texts
    with at least ``min_letters`` letters (5 or more) and ``min_count``
    occurrences.

    ``n_near`` counts the near words. ``form`` is the commonest of them, on a
    tie the first in code-point order, if it occurs at least ``times`` as often
    as the word; else it is null. ``root`` is where following the forms ends,
    the word itself if it has none. Null and empty texts have no words; repeated
    rows count each time; other columns of ``docs`` are ignored.
    """
    if min_letters <= SHORTEST or times < 2:
        raise ValueError(f"words need more than {SHORTEST} letters, and forms must be at least twice as common")
    checkpoint_root(docs.sparkSession)
    # Few bytes, but much work for each word: not to be merged into few tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = count_words(docs, text_col, min_letters, min_count).repartition(tasks, "word").checkpoint()
    near = near_words(words).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    near = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.max("other_n").alias("most"),
        F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"),
    )
    common = F.col("most") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.other")).alias("form"), F.when(common, F.col("most")).alias("form_n"),
    ).checkpoint()
    return found.join(_roots(found, times), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(found: DataFrame, times: int) -> DataFrame:
    """``(word, root)`` for words with a form. Each form is ``times`` as common
    as the word before it, so few steps lead to the last one, and each join
    doubles the steps taken."""
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    most = found.agg(F.max("n")).first()[0] or 1
    for _ in range(ceil(log2(max(1.0, log(most, times)))) if most > 1 else 0):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots
