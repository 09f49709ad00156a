"""A minimal perfect hash in numpy: it numbers n distinct keys from 0 to n - 1 in about four bits a key."""

from __future__ import annotations

import numpy as np

ROOM = 2
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def picks(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A bit below ``size`` for each key, different at every level. Keys are pairs of unsigned 64-bit numbers."""
    mixed = keys[:, 0] ^ (keys[:, 1] + np.uint64(level + 1)) * SPREAD
    mixed = (mixed ^ (mixed >> np.uint64(32))) * SPREAD
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Levels of bits (Limasset et al., 2017, "Fast and scalable minimal perfect hashing for massive key sets").

    At each level every remaining key picks a bit. Keys that are alone on their bit set it and stay there; the others
    go on to the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, words: np.ndarray, sizes: list[int]):
        self.words, self.sizes = words, sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of distinct ``keys``, an array of n rows and two unsigned 64-bit columns."""
        words, sizes = [np.zeros(0, np.uint64)], []
        while len(keys):
            size = -(-ROOM * len(keys) // 64) * 64
            bits = picks(keys, len(sizes), size)
            alone = np.bincount(bits, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[bits]]
            sizes.append(size)
        return cls(np.concatenate(words), sizes)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. A key that isn't in the set gets the number of another one, or -1."""
        found, left, begin = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            bits = begin + picks(keys[left], level, size)
            word, bit = self.words[bits >> 6], (bits & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (self.before[bits >> 6] + below)[here]
            left, begin = left[~here], begin + size
        return found
