"""Hashes of words and word sequences for whole Arrow batches, computed with NumPy.

A sequence's hash is a polynomial in its words' hashes modulo 2**64, so one
running sum gives the hash of any stretch of words.  A word's own hash is made
the same way from random values for its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tarmac.llm.mphf import mix

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES = mix(np.arange(256), 77)


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, as far as they were asked for."""

    def __init__(self, base: int):
        self.bases = [base, pow(base, -1, 1 << 64)]
        self.values = [np.ones(1, np.uint64)] * 2

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if self.values[0].size < n:
            size = 1 << (n - 1).bit_length()
            for i, base in enumerate(self.bases):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                self.values[i] = np.cumprod(steps, dtype=np.uint64)
        return self.values[0][:n], self.values[1][:n]


_BYTES, _SHORT, _LONG = Powers(0x9E3779B97F4A7C15), Powers(0xD6E8FEB86659FD93), Powers(0xA0761D6478BD642F)


class BatchWords:
    """The words of a batch of texts: where each document's words begin, and their hashes."""

    def __init__(self, texts: pa.StringArray):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
        offsets -= offsets[0]
        space = SPACE[data]
        # Texts lie end to end, so a text's edge also ends a word.
        after_break, before_break = np.ones(data.size + 1, bool), np.ones(data.size + 1, bool)
        after_break[1:], before_break[:-2] = space, space[1:]
        after_break[offsets] = True
        before_break[offsets[1:] - 1] = True
        starts = np.flatnonzero(~space & after_break[:-1])
        ends = np.flatnonzero(~space & before_break[:-1]) + 1
        power, inverse = _BYTES.get(data.size + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * power[:-1], dtype=np.uint64)])
        self.hashes = mix((sums[ends] - sums[starts]) * inverse[starts], 3)
        #: Document ``i`` has the words ``first[i]`` to ``first[i + 1]``.
        self.first = np.searchsorted(starts, offsets)
        self._sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sequence_hashes(self, start: np.ndarray, end: np.ndarray, short: bool = False) -> np.ndarray:
        """Hash of the words ``start`` to ``end`` (exclusive); ``short`` chooses a second, independent hash."""
        if short not in self._sums:
            power, inverse = (_SHORT if short else _LONG).get(self.hashes.size + 1)
            sums = np.cumsum(self.hashes * power[:-1], dtype=np.uint64)
            self._sums[short] = np.concatenate([np.zeros(1, np.uint64), sums]), inverse
        sums, inverse = self._sums[short]
        return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64), 5 + short)
