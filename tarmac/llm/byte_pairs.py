"""Fast encoding of whole batches with a byte-level BPE model of the tokenizers library.

Such a model first cuts a text into letters, digits, marks and white space, where
a space belongs to what follows it, and never joins characters across these
cuts.  A text's ids are therefore those of its words, each taken with the space
before it.  Natural text repeats its words: the words of a batch are numbered,
and each worker encodes a new one once and keeps its ids.
"""

from __future__ import annotations

import struct
from typing import ClassVar

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tarmac.llm.word_cache import MARKS, byte_letters
from tarmac.llm.word_spans import SPACE, byte_set, text_bytes

#: Words a worker keeps; beyond it the cache starts anew, which costs time but changes no result.
MAX_WORDS = 1_000_000
#: Longer ones are encoded but not kept.
MAX_WORD_LENGTH = 64
#: Python and the library agree on which characters before this one are letters.
KNOWN_LETTERS = "ɐ"
#: Bytes that surely neither are nor begin nor end a white-space character.
SOLID = ~SPACE & ~byte_set(bytes(range(0x20))) & (np.arange(256) < 0x80)
#: The same, with those that begin letters of European languages.
SOLID_START = SOLID | byte_set(bytes(range(0xC3, 0xE1)))


class BytePairs:
    """Encodes texts to ids of 32 bits."""

    _shared: ClassVar[dict[str, BytePairs]] = {}

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_file(tokenizer)
        self.core = self.tokenizer.model
        self.letters = byte_letters()
        if any(c.isspace() for t in self.tokenizer.get_added_tokens_decoder().values() for c in t.content):
            raise ValueError("a special token that holds white space could lie across two words")
        self.words: dict[str, bytes] = {}

    @classmethod
    def shared(cls, tokenizer: str) -> BytePairs:
        """The worker process's encoder for this tokenizer; it outlives a single task."""
        if tokenizer not in cls._shared:
            cls._shared[tokenizer] = cls(tokenizer)
        return cls._shared[tokenizer]

    def _known(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = self._encode_word(word)
            if len(word) <= MAX_WORD_LENGTH:
                self.words[word] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        """Ids of a new word, which may begin with a space."""
        letters = word[word[:1] == " ":]
        if letters.isalpha() and (word.isascii() or max(word) < KNOWN_LETTERS):
            ids = [piece.id for piece in self.core.tokenize(word.encode().decode("latin-1").translate(self.letters))]
            return struct.pack(f"<{len(ids)}I", *ids)
        # Marks after a letter are cut off from it; special tokens hold letters and marks, so they stay whole.
        stem = letters.rstrip(MARKS)
        if stem != letters and stem.isalpha() and max(stem) < KNOWN_LETTERS:
            end = len(word) - len(letters) + len(stem)
            return self._known(word[:end]) + self._known(word[end:])
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: pa.StringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``end_id``, and where each text's ids begin (one more for the end)."""
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        data, offsets = text_bytes(texts)
        begins = np.zeros(data.size + 1, bool)
        before, after = SOLID[data[:-1]], SOLID_START[data[1:]]
        begins[:-2] = (data[:-1] == 0x20) & after
        # A line break that stands alone is a part of its own.
        alone = 1 + np.flatnonzero((data[1:-1] == 0x0A) & before[:-1] & after[1:]) if data.size else offsets[:0]
        begins[alone] = begins[alone + 1] = begins[offsets] = True
        starts = np.flatnonzero(begins)
        parts = pa.StringArray.from_buffers(starts.size - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))
        numbered = parts.dictionary_encode()
        known = pa.array([*map(self._known, numbered.dictionary.to_pylist()), struct.pack("<I", end_id)], pa.large_binary())
        closed = np.searchsorted(starts, offsets)
        codes = np.insert(numbered.indices.to_numpy(zero_copy_only=False), closed[1:], len(known) - 1)
        ids = known.take(pa.array(codes))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[:codes.size + 1] // 4
        return np.frombuffer(ids.buffers()[2], "<u4"), ends[closed + np.arange(closed.size)]
