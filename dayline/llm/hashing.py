"""Vectorised hashes of words and word n-grams.

A block of texts is hashed with a handful of NumPy passes over its bytes
instead of one Python step per word. Words are the longest runs of bytes other
than space, tab, line feed, vertical tab, form feed and carriage return; in
UTF-8 none of these occurs inside another character.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_BYTE_VALUE = np.random.default_rng(2).integers(1, 1 << 63, 256, dtype=np.uint64)
_GAP = b" "


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that scatters neighbouring values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of many texts at once; keeps its power tables between calls."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in order, and where each text's words begin
        (one more entry than texts)."""
        data = np.frombuffer(_GAP.join(texts) + _GAP, np.uint8)
        if len(data) >= len(self._up):
            self._up, self._down = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
        inside = _WORD_BYTE[data]
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0))
        first, end = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * self._up[:len(data)], out=sums[1:])
        words = mix((sums[end] - sums[first]) * self._down[first] + (end - first).astype(np.uint64))
        ends = np.cumsum([len(t) + 1 for t in texts])
        return words, np.concatenate([[0], np.searchsorted(first, ends)]).astype(np.int64)


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` words from each position; ``len(words) - n + 1`` of them."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * _BASE + words[i:i + count]
    return mix(out)
