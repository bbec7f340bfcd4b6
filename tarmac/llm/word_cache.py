"""Fast encoding with a tokenizers-library model that drops white space.

Such a model never joins characters across white space, so a text's ids are
the ids of its white-space-separated words, one after the other.  Natural text
repeats its words: each worker encodes a new word once with the library and
keeps the bytes of its ids.
"""

from __future__ import annotations

import json
import os
import struct
from typing import ClassVar
from unicodedata import is_normalized

from tokenizers import Tokenizer

#: Words a worker keeps; beyond it the cache starts anew, which costs time but changes no result.
MAX_WORDS = 1_000_000
#: Longer words are encoded but not kept.
MAX_WORD_BYTES = 64
#: ASCII marks that, after a letter, form a piece of their own to the end of the word (an apostrophe may not).
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The characters that byte-level models write for bytes: printable ones stand for themselves, others follow from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordCache:
    """Encodes UTF-8 texts to little-endian ids of ``width`` bytes."""

    _shared: ClassVar[dict[str, WordCache]] = {}

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_file(tokenizer)
        self.core = self.tokenizer.model
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.letters = byte_letters()
        steps = json.loads(self.tokenizer.to_str())
        kinds = [s["type"] for part in ("normalizer", "pre_tokenizer")
                 for s in (steps[part] or {}).get("normalizers", (steps[part] or {}).get("pretokenizers", []))]
        #: In this pipeline a lower-case word of letters reaches the BPE model as one piece.
        self.lowers = kinds == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
        self.words: dict[bytes, bytes] = {}

    @classmethod
    def shared(cls, tokenizer: str) -> WordCache:
        """The worker process's cache for this tokenizer; it outlives a single task."""
        if tokenizer not in cls._shared:
            cls._shared[tokenizer] = cls(tokenizer)
        return cls._shared[tokenizer]

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def _known(self, word: bytes) -> bytes:
        """Ids of a part of a word, kept as if it had stood alone."""
        ids = self.words.get(word)
        if ids is None:
            ids = self._encode_word(word)
            if len(word) <= MAX_WORD_BYTES:
                self.words[word] = ids
        return ids

    def _encode_word(self, word: bytes) -> bytes:
        """Ids of one new word."""
        text = word.decode()
        if self.lowers and "<|" not in text:
            stem = text.rstrip(MARKS)
            if stem != text and stem[-1:].lower()[-1:].isalpha():
                return self._known(stem.encode()) + self._known(text[len(stem):].encode())
            if text.isalpha() and text == text.lower() and (text.isascii() or is_normalized("NFC", text)):
                as_letters = text if text.isascii() else word.decode("latin-1").translate(self.letters)
                return self._pack([piece.id for piece in self.core.tokenize(as_letters)])
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: bytes) -> bytes:
        """Ids of the whole text, without special tokens added."""
        # Special tokens are recognised before letters are lowered, so texts that may hold some stay as they are.
        words = (text.lower() if self.lowers and b"<|" not in text else text).split()
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        known, long = self.words, {}
        for word in set(words).difference(known):
            (known if len(word) <= MAX_WORD_BYTES else long)[word] = self._encode_word(word)
        if long:
            return b"".join([known[w] if w in known else long[w] for w in words])
        return b"".join(map(known.__getitem__, words))
