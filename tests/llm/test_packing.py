"""Packing of documents: exact token round trip, whole sequences, and few of them, on texts made up for the test."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import packing
from tarmac.llm.byte_pairs import BytePairs
from tarmac.llm.word_cache import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")


def best_fit_decreasing(lengths: list[int]) -> int:
    """Sequences that a plain best fit needs."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        gap = min(fitting) if fitting else 1024
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def test_batches_are_encoded_as_the_library_does():
    rnd = random.Random(1)
    bits = [" ", " ", "  ", "\n", "\n", "\t", "a", "Hello", "don't", "'s", "é", "日本", "12", "!", "...", "\x1c", "\x85", "\xa0",
            "　", "<|endoftext|>", "<|", "ß", "İ", "̀", "😀", "²", "\r\n", "​", "ª", "\x00"]
    model, fast = Tokenizer.from_file(PATH), BytePairs(PATH)
    for _ in range(150):
        texts = ["".join(rnd.choice(bits) for _ in range(rnd.randint(0, 12))) for _ in range(rnd.randint(0, 100))]
        ids, ends = fast.encode(pa.array(texts, pa.string()), 2)
        for i, text in enumerate(texts):
            assert ids[ends[i]:ends[i + 1]].tolist() == [*model.encode(text, add_special_tokens=False).ids, 2], repr(text)


@pytest.mark.parametrize("lengths", [[1024] * 3, [1, 2, 3], [1023] * 7, range(1, 1025), [340, 341, 343] * 300, [600, 424] * 50, []])
def test_plans_fill_sequences_without_gaps(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=1025)
    plan, used = packing.plan_sequences(counts), defaultdict(list)
    for i, (length, number, sequence, offset) in enumerate(plan.tolist()):
        last = plan[i + 1, 1] if i + 1 < len(plan) and plan[i + 1, 0] == length else counts[length]
        for k in range(last - number):
            used[sequence + k].append((offset, length))
    assert sum(map(len, used.values())) == len(lengths)
    for parts in used.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) <= 1024
    assert len(used) <= best_fit_decreasing(lengths) * 1.01


def test_packed_documents_hold_all_ids(spark):
    rnd = random.Random(4)
    texts = [None, "", " ", "x" * 9000, "word " * 5000] + [
        " ".join(rnd.choice(["The", "cat", "sat,", "1999", "né"]) for _ in range(rnd.choice([3, 50, 400, 1500]))) for _ in range(120)]
    rows = [(i, t, 1, "clash") for i, t in enumerate([*texts, *texts[:9]])] + [(None, "a b", 1, "x"), (None, "c", 1, "x"), (7, "d", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, part string").repartition(5)
    packed = packing.pack_pieces(packing.encode_pieces(docs, PATH, 2)).cache()
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.sequences(packed).collect()}
    pieces, model = defaultdict(dict), Tokenizer.from_file(PATH)
    for r in packed.withColumn("crc", F.crc32("ids")).collect():
        ids = sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert zlib.crc32(ids.tobytes()) == r["crc"] and ids.size == r["length"]
        if r["doc_id"] not in (None, 7):
            pieces[r["doc_id"]][r["piece"]] = (r["start"], ids.tolist())
    for doc_id, text, *_ in rows:
        if doc_id in (None, 7):
            continue
        whole = []
        for piece in range(len(pieces[doc_id])):
            start, ids = pieces[doc_id][piece]
            assert start == len(whole) and (piece == 0 or len(ids) == 1024)
            whole += ids
        assert whole == [*model.encode(text or "", add_special_tokens=False).ids, 2]
    assert all(s.size <= 1024 for s in sequences.values())
    assert len(sequences) <= best_fit_decreasing([r["length"] for r in packed.collect()]) * 1.01
    assert sum(s.size for s in sequences.values()) == packed.agg(F.sum("length")).first()[0]


def test_an_empty_table_has_no_sequences(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_pieces(packing.encode_pieces(none, PATH, 2)).count() == 0
