"""Word-shingle sets of whole texts, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of_base(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1 << 16), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers[:n]


def word_hashes(text: str) -> np.ndarray:
    """A hash per word. Words are what stands between ASCII blanks; A-Z count as a-z."""
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8)
    inside = np.concatenate([[False], ~_SPACE[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # Base powers run backwards from the word's end, so equal words hash alike anywhere.
    back = np.repeat(ends, ends - starts) - np.flatnonzero(inside[1:-1]) - 1
    terms = (codes[inside[1:-1]].astype(np.uint64) + np.uint64(1)) * _powers_of_base(int(back.max()) + 1)[back]
    lengths = ends - starts
    return mixed(np.add.reduceat(terms, np.cumsum(lengths) - lengths))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `words` words; a shorter text is one run.

    Null texts and texts without words have an empty set.
    """
    found = word_hashes(text or "")
    if not len(found):
        return found
    n = min(words, len(found))
    runs = np.zeros(len(found) - n + 1, np.uint64)
    for i in range(n):
        runs = mixed(runs * np.uint64(_BASE) + found[i : i + len(runs)])
    return np.unique(mixed(runs + np.uint64(n)))
