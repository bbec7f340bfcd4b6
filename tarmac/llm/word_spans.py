"""Exact word numbers for whole Arrow batches of text, found with NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def byte_set(chars: bytes) -> np.ndarray:
    """Table of 256 flags that marks the given bytes."""
    flags = np.zeros(256, bool)
    flags[list(chars)] = True
    return flags


#: ASCII white space, which ends words in all operators.
SPACE = byte_set(b" \t\n\v\f\r")


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column that lie end to end, and where each text begins (one more for the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class WordSpans:
    """The words of texts that lie end to end: their places, text and numbers.

    Document ``i`` has the words ``first[i]`` to ``first[i + 1]``.  Equal words
    have equal ``codes``, which are positions in ``vocabulary``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE):
        inside = ~breaks[data]
        begins, stops = np.ones(data.size + 1, bool), np.ones(data.size + 1, bool)
        begins[1:], stops[:-2] = ~inside, ~inside[1:]
        begins[offsets] = True  # a text's edge also ends a word
        stops[offsets[1:] - 1] = True
        self.starts = np.flatnonzero(inside & begins[:-1])
        self.ends = np.flatnonzero(inside & stops[:-1]) + 1
        self.first = np.searchsorted(self.starts, offsets)
        ends = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        self.words = pa.StringArray.from_buffers(len(self.starts), pa.py_buffer(ends.astype(np.int32)),
                                                 pa.py_buffer(data[inside]))
        encoded = self.words.dictionary_encode()
        self.codes = encoded.indices.to_numpy(zero_copy_only=False)
        self.vocabulary = encoded.dictionary
        self.doc = np.repeat(np.arange(offsets.size - 1), np.diff(self.first))

    @classmethod
    def of(cls, texts: pa.StringArray) -> WordSpans:
        return cls(*text_bytes(texts))
