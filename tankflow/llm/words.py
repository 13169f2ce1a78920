"""Word and n-gram hashes of whole texts, computed for many texts at once.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Hashes have 64 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tankflow.llm.blocks import utf8

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SPAN = 1 << 18


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _SPAN), _powers(_BASE_INVERSE, _SPAN)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _hash_span(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word of data, by differences of running sums."""
    up, down = (_UP, _DOWN) if len(data) <= _SPAN else (_powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts: hash, byte range, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of size words within one text."""
        count = np.maximum(np.diff(self.first) - size + 1, 0)
        starts = np.arange(count.sum()) + np.repeat(self.first[:-1] - (np.cumsum(count) - count), count)
        if not len(starts):
            return starts, np.zeros(0, np.uint64)
        total = np.zeros(len(self.hashes) - size + 1, np.uint64)
        for k in range(size):
            total += self.hashes[k : k + len(total)] * _STEP[k]
        return starts, mix(total)[starts]


def covered(starts: np.ndarray, lengths: np.ndarray | int, total: int) -> np.ndarray:
    """Which of total positions the spans cover."""
    steps = np.bincount(starts, minlength=total + 1) - np.bincount(starts + lengths, minlength=total + 1)
    return np.cumsum(steps[:total]) > 0


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Words of a text column; null counts as empty, lower folds A-Z only."""
    data, offsets = utf8(column)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    edges = np.unique(offsets[:-1][offsets[:-1] < len(data)])
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[edges] = inside[edges]
    closes[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        base = starts[word]
        stop = max(int(np.searchsorted(ends, base + _SPAN, side="right")), word + 1)
        part = slice(word, stop)
        hashes[part] = _hash_span(data[base : ends[stop - 1]], starts[part] - base, ends[part] - base)
        word = stop
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)
