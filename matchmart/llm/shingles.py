"""Hashes of words and of runs of five words, worked out over a whole text at once."""

from __future__ import annotations

import numpy as np

SHINGLE = 5
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes that words consist of: letters, digits, and all of a character outside ASCII.
WORD_BYTE = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])

_powers = {base: np.ones(1, np.uint64) for base in (BASE, INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit values, equal for equal input."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, whatever its case and the marks around it."""
    raw = np.frombuffer(text.lower().encode(), np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = WORD_BYTE[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(raw * powers(BASE, len(raw)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(raw) + 1)[starts])


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """A hash of every run of ``size`` words; fewer words make one run, none make none."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(BASE) + words[k : k + n]
    return mixed(runs)


def by_occurrence(values: np.ndarray) -> np.ndarray:
    """The same hashes, but for the second and later occurrences of one, which get their own."""
    ordered = np.sort(values)
    if not (ordered[1:] == ordered[:-1]).any():
        return values
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    occurrence = np.arange(len(values)) - np.repeat(first, np.diff(np.append(first, len(values))))
    labelled = values.copy()
    labelled[order] += occurrence.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return labelled
