"""Hashes of all words and word shingles of many texts at once, with numpy."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed, invertible scramble)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def joined_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case texts in UTF-8, a zero byte before and after each, and where each text ends."""
    encoded = [text.lower().encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\0" + b"\0".join(encoded) + b"\0", dtype=np.uint8)
    return data, np.cumsum(np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) + 1)


def word_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words: letters, digits and characters beyond ASCII but for punctuation."""
    inside = _IN_WORD[data]
    for first, second, length in ((0xC2, (0xA0, 0xBF), 2), (0xE2, (0x80, 0x81), 3), (0xE3, (0x80, 0x80), 3)):
        at = np.flatnonzero(data[:-length] == first)
        at = at[(data[at + 1] >= second[0]) & (data[at + 1] <= second[1])]
        for k in range(length):
            inside[at + k] = False
    return inside


def word_spans(inside: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each word, and the number of words of each text."""
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    return starts, stops, np.diff(np.searchsorted(starts, ends), prepend=0)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, one after another, and the number of words of each text."""
    data, ends = joined_bytes(texts)
    inside = word_bytes(data)
    starts, _, counts = word_spans(inside, ends)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), counts
    terms = np.where(inside, data, 0).astype(np.uint64) * powers(_MULTIPLIER, len(data))
    return mixed(np.add.reduceat(terms, starts) * powers(_INVERSE, len(data))[starts]), counts


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words within a text, and the number of runs of each text."""
    runs = np.maximum(counts - (size - 1), 0)
    if not runs.sum():
        return np.zeros(0, dtype=np.uint64), runs
    n = len(hashes) - size + 1
    combined = np.zeros(n, dtype=np.uint64)
    for k, power in enumerate(powers(_MULTIPLIER, size)):
        combined += hashes[k : k + n] * power
    last = np.cumsum(counts)
    within = np.ones(len(hashes) + size, dtype=bool)
    for k in range(1, size):  # runs that would begin in the last words of a text
        at = last - k
        within[at[counts >= k]] = False
    return mixed(combined[within[:n]]), runs
