"""SentencePiece models on the tokenizers library: encode and decode documents.

The model file is read field by field, and its parts are rebuilt as a
tokenizers pipeline: the normaliser with its character map, the metaspace mark
for spaces, the scored pieces and the fallback to bytes.  Both kinds of model
are handled, unigram and BPE.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers

from tarmac.llm.batches import read_table, rows_by_size, text_or_empty
from tarmac.llm.word_cache import MAX_WORD_BYTES, MAX_WORDS, tokenizer_file

MARK = "▁"
#: Values of the model file's piece and model types.
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6
UNIGRAM, BPE = 1, 2


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    add_prefix: bool = True
    squeeze_spaces: bool = True

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Parse the protobuf file at ``path``."""
        with open(path, "rb") as f:
            data = f.read()
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0]
                model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, 1)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.model_type, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(_fields(value))
                model.character_map = rules.get(2, b"")
                model.add_prefix, model.squeeze_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        return model

    def tokenizer(self, prefix: bool) -> Tokenizer:
        """The same model as a tokenizers pipeline; ``prefix`` puts the space first that the model asks for."""
        ids = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
        unknown = next((i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN), 0)
        if self.model_type == UNIGRAM:
            core = models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, self.byte_fallback)
        elif self.model_type == BPE:
            core = models.BPE(ids, self._merges(ids), unk_token=self.pieces[unknown][0], fuse_unk=True,
                              byte_fallback=self.byte_fallback)
        else:
            raise ValueError(f"model type {self.model_type} is neither unigram nor BPE")
        out = Tokenizer(core)
        steps = [normalizers.Precompiled(self.character_map)] if self.character_map else []
        if self.squeeze_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        steps.append(normalizers.Replace(" ", MARK))
        out.normalizer = normalizers.Sequence([*steps, normalizers.Prepend(MARK)] if prefix else steps)
        return out

    def _merges(self, ids: dict[str, int]) -> list[tuple[str, str]]:
        """Every way to join two pieces into a third, best score first."""
        found = []
        for i, (piece, score, kind) in enumerate(self.pieces):
            if kind in (UNKNOWN, CONTROL, USER_DEFINED, BYTE):
                continue
            for at in range(1, len(piece)):
                left, right = piece[:at], piece[at:]
                if left in ids and right in ids:
                    found.append((-score, i, ids[left], ids[right], left, right))
        return [(left, right) for *_, left, right in sorted(found)]

    def joins_words(self) -> bool:
        """True if some piece has a space after another character, so that words can't be encoded apart."""
        return any(MARK in piece.lstrip(MARK) for piece, _, kind in self.pieces if kind not in (CONTROL, UNKNOWN))


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield tag >> 3, data[at:at + size]
            at += size


class PieceCodec:
    """Encodes and decodes texts.

    Where no piece crosses from a word into the next space, a text's ids are
    those of its words with the spaces before them.  New words are encoded in
    one multithreaded batch, compared with the SentencePiece library and kept.
    """

    _shared: ClassVar[dict[str, PieceCodec]] = {}

    def __init__(self, path: str):
        self.model = PieceModel.read(path)
        self.original = sentencepiece.SentencePieceProcessor(model_file=path)
        self.by_word = self.model.add_prefix and not (
            self.model.joins_words() or self.model.character_map or self.model.squeeze_spaces)
        self.tokenizer = self.model.tokenizer(prefix=self.model.add_prefix and not self.by_word)
        self.differences = 0
        self.words: dict[bytes, bytes] = {}
        self.texts = [self._piece_text(piece, kind) for piece, _, kind in self.model.pieces]

    @classmethod
    def shared(cls, path: str) -> PieceCodec:
        """The worker process's codec for this model."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    @staticmethod
    def _piece_text(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return b"" if kind == CONTROL else " ⁇ ".encode() if kind == UNKNOWN else piece.replace(MARK, " ").encode()

    def _encode_new(self, parts: list[bytes]) -> list[bytes]:
        """Ids of each part, checked for parity with the SentencePiece library.

        Where equally good merges compete, the two may choose differently; the
        original's choice counts then, and ``differences`` tells how often.
        """
        texts = [p.decode() for p in parts]
        ours = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        # A word comes with its space; the original puts one there itself.
        theirs = self.original.encode([t[1:] for t in texts] if self.by_word else texts, num_threads=1)
        for i, (text, a, b) in enumerate(zip(texts, ours, theirs)):
            if a != b and text != " ":
                self.differences += 1
                ours[i] = b
        return [np.array(ids, "<i4").tobytes() for ids in ours]

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a UTF-8 text, without control ids."""
        if not text:
            return np.zeros(0, "<i4")
        if not self.by_word:
            return np.frombuffer(self._encode_new([text])[0], "<i4")
        parts = _words_with_spaces(b" " + text.replace(MARK.encode(), b" "))
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        known = self.words
        new = list({p for p in parts if p not in known})
        extra = {}
        for part, ids in zip(new, self._encode_new(new) if new else ()):
            (known if len(part) <= MAX_WORD_BYTES else extra)[part] = ids
        return np.frombuffer(b"".join([extra[p] if p in extra else known[p] for p in parts]), "<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        """Text of the ids, without the space that the model puts first."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist()))
        return text[1:] if self.model.add_prefix and text[:1] == b" " else text


def _words_with_spaces(text: bytes) -> list[bytes]:
    """Cut before every run of spaces: each part is such a run and the word after it."""
    parts, spaces = [], b""
    for word in text.split(b" ")[1:]:
        if word:
            parts.append(spaces + b" " + word)
            spaces = b""
        else:
            spaces += b" "
    return [*parts, spaces] if spaces else parts


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode whole texts and decode them again: ``doc_id, n_tokens, ids, restored``.

    ``restored`` tells whether the decoded text equals the original.  It is
    false only where the model itself loses something: a character map, squeezed
    spaces, or a literal "▁", which stands for a space.  NULL and empty texts
    have no ids.  Each row is treated alone, so repeated ids do no harm.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec.shared(model)
        for batch in (part for whole in batches for part in rows_by_size(whole, "text")):
            texts = [t.as_buffer().to_pybytes() for t in batch.column("text")]
            ids = [codec.encode(t) for t in texts]
            ends = np.cumsum([0, *(x.size for x in ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                 pa.array([codec.decode(x) == t for x, t in zip(ids, texts)])],
                names=["doc_id", "n_tokens", "ids", "restored"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, n_tokens int, ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """Texts of ``doc_id, ids`` rows: ``doc_id, text``.  NULL ids give a NULL text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec.shared(model)
        for batch in batches:
            texts = [None if x.as_py() is None else codec.decode(np.array(x.as_py(), "<i4")).decode(errors="replace")
                     for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_documents(read_table(spark, tables_dir, "documents"), model or tokenizer_file("piece_bpe_32k.model"))
