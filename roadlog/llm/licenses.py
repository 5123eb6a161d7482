"""Short license notices in documents, tolerant of small edits.

The text is reduced to lower-case words joined by single spaces. A notice that
may hold ``k`` edits is cut into ``k + 1`` parts; at least one part survives
any ``k`` edits unchanged, so exact searches for the parts find every
candidate. Around each candidate, bounded-error matching finds the best
alignment, counts its edits and reports its span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlog.llm.words import plain_words


class Notice(NamedTuple):
    """A phrase in lower-case words, the label it stands for and the edits
    (insertions, deletions, substitutions) that a match may hold."""

    label: str
    phrase: str
    edits: int


NOTICES = (
    Notice("cc-by", "cc by", 0),
    Notice("gpl", "general public license", 1),
    Notice("reserved", "all rights reserved", 1),
    Notice("apache", "licensed under the apache license", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc", "creative commons attribution", 2),
    Notice("isc", "permission to use copy modify and or distribute this software", 3),
    Notice("mit", "permission is hereby granted free of charge to any person", 3),
    Notice("mit", "released under the mit license", 2),
    Notice("mpl", "subject to the terms of the mozilla public license", 3),
    Notice("unlicense", "free and unencumbered software released into the public domain", 3),
)

_MATCHES = "array<struct<label:string,phrase:string,edits:int,first_word:bigint,text:string>>"


@lru_cache
def _pattern(notice: Notice):
    return regex.compile(rf"(?b)(?<= )(?:{notice.phrase}){{e<={notice.edits}}}(?= )")


def _parts(notice: Notice) -> list[tuple[int, str]]:
    """The notice cut into ``edits + 1`` parts, with their offsets."""
    n = notice.edits + 1
    cuts = [len(notice.phrase) * i // n for i in range(n + 1)]
    return [(a, notice.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


def _places(text: str, part: str) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def find_notices(text: str, notices: tuple[Notice, ...] = NOTICES) -> list[tuple[Notice, int, int, int]]:
    """``(notice, edits, start, end)`` of every match in a text of plain words
    with a space before and after each word, ordered by start."""
    found = {}
    for notice in notices:
        tried = set()
        for offset, part in _parts(notice):
            for at in _places(text, part):
                low = max(0, at - offset - notice.edits - 1)
                if low in tried:
                    continue
                tried.add(low)
                match = _pattern(notice).search(text[low : at - offset + len(notice.phrase) + notice.edits + 1])
                if match:
                    key, edits = (notice, low + match.start()), sum(match.fuzzy_counts)
                    if key not in found or edits < found[key][0]:
                        found[key] = edits, low + match.end()
    return sorted(((n, e, s, end) for (n, s), (e, end) in found.items()), key=lambda x: (x[2], x[0]))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``(id, n_words, matches)`` for every row: the number of words and each
    notice found, with its label, phrase, edits, first word (from 0) and the
    matched words. Null and empty texts have no words and no matches; repeated
    rows and null ids are kept."""

    @F.pandas_udf(f"n_words bigint, matches {_MATCHES}")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = plain_words(text)
            plain = f" {b' '.join(words).decode('utf-8', 'replace')} "
            before, seen, matches = 0, 0, []
            for notice, edits, start, end in find_notices(plain, notices):
                before, seen = before + plain.count(" ", seen, start), start
                matches.append({"label": notice.label, "phrase": notice.phrase, "edits": edits, "first_word": before - 1, "text": plain[start:end]})
            rows.append((len(words), matches))
        return pd.DataFrame(rows, columns=["n_words", "matches"])

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col).cast("binary")).alias("m")).select("id", "m.*")
