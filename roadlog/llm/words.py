"""Splitting UTF-8 texts into words and hashing the words."""

from __future__ import annotations

import numpy as np
import xxhash

#: Keeps 0-9, a-z and bytes of non-ASCII letters, lower-cases A-Z and turns
#: every other byte into a space.
_PLAIN = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and non-ASCII characters;
    none for a null text."""
    return text.translate(_PLAIN).split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def numbered(words: list[bytes]) -> np.ndarray:
    """A number for each word; equal words have equal numbers, below the number
    of words."""
    names = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(names.__getitem__, words), np.int64, len(words))


def repeated_places(letters: np.ndarray, size: int) -> np.ndarray:
    """Whether each place is covered by ``size`` letters in a row that stand
    somewhere else in the sequence too. Compares them by 64-bit hashes."""
    n = len(letters) - size + 1
    if n < 2:
        return np.zeros(len(letters), bool)
    window, names = np.zeros(n, np.uint64), letters.astype(np.uint64) + np.uint64(1)
    for k in range(size):
        window = (window ^ names[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        window ^= window >> np.uint64(29)
    ordered = np.sort(window)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(letters), bool)
    again = np.zeros(len(letters) + 1, np.int64)
    again[:n] = twice[np.minimum(np.searchsorted(twice, window), len(twice) - 1)] == window
    total = np.cumsum(again)
    return total[:-1] > np.concatenate([np.zeros(size, np.int64), total[: len(letters) - size]])
