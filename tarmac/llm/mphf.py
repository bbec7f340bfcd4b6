"""Minimal perfect hashing of 64-bit keys, built and queried with NumPy.

Keys are hashed into a bit array; keys that land alone keep their bit, the
others move on to the next, smaller array.  A key's slot is the number of set
bits before its own, so ``n`` keys get the slots ``0..n-1`` and a lookup needs
a few memory reads however many keys there are.  A key that was never added
also gets some slot: callers keep a fingerprint per slot to tell it apart.
"""

from __future__ import annotations

import numpy as np

LEVELS = 48


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed 64-bit hash of each key (the SplitMix64 finaliser)."""
    x = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """``words`` holds the bit arrays of all levels, ``sizes`` their lengths in bits."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes = words, sizes
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words).astype(np.int64))])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        left, words, sizes = keys.astype(np.uint64), [], []
        for level in range(LEVELS):
            if not left.size:
                break
            size = -(-2 * left.size // 64) * 64
            at = (mix(left, level) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[at]]
        if left.size:
            raise ValueError("keys are not distinct")
        return cls(np.concatenate(words) if words else np.zeros(0, "<u8"), np.array(sizes, np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 where no level has a bit for it."""
        keys = keys.astype(np.uint64)
        out = np.full(keys.size, -1, np.int64)
        todo = np.arange(keys.size)
        for level, size in enumerate(self.sizes):
            if not todo.size:
                break
            at = (mix(keys[todo], level) % np.uint64(size)).astype(np.int64) + self.starts[level]
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[todo[hit]] = self.before[at[hit] >> 6] + below[hit]
            todo = todo[~hit]
        return out
