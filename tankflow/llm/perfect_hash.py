"""Minimal perfect hashing of integer keys by levels of collision-free slots.

At each level the keys left are hashed to twice as many slots; keys alone in
their slot are placed there, the others go on to the next level.  The place of
a key among all taken slots is its number, from 0 to the number of keys less 1.
A stored fingerprint tells keys of the set from others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tankflow.llm.words import mix


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64)
    return (mix(keys.astype(np.uint64) + seed) % np.uint64(size)).astype(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectHash:
    """Numbers the keys it was built from; -1 for nearly all other keys."""

    sizes: np.ndarray  # slots of each level
    taken: np.ndarray  # packed bits of all levels' slots
    fingerprints: np.ndarray  # by number
    before: np.ndarray  # taken slots in front of each byte of taken

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """keys must be distinct."""
        sizes, levels, rest = [], [], keys
        while len(rest):
            size = 2 * len(rest) + 1
            slots = _slots(rest, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            rest = rest[~alone[slots]]
        taken = np.packbits(np.concatenate(levels)) if levels else np.zeros(0, np.uint8)
        before = np.cumsum(np.bitwise_count(taken), dtype=np.int64) - np.bitwise_count(taken)
        out = cls(np.array(sizes, np.int64), taken, np.zeros(len(keys), np.uint32), before.astype(np.uint32))
        out.fingerprints[out._numbers(keys)] = _fingerprints(keys)
        return out

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        numbers, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            slots = base + _slots(keys[open_], level, size)
            # The first slot of a byte is its highest bit.
            byte, upto = slots >> 3, self.taken[slots >> 3].astype(np.int64) >> (7 - (slots & 7))
            hit = (upto & 1).astype(bool)
            numbers[open_[hit]] = self.before[byte[hit]] + np.bitwise_count(upto[hit]).astype(np.int64) - 1
            open_, base = open_[~hit], base + size
        return numbers

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 where the fingerprint rules the key out."""
        numbers = self._numbers(keys)
        known = numbers >= 0
        known[known] = self.fingerprints[numbers[known]] == _fingerprints(keys[known])
        return np.where(known, numbers, -1)
