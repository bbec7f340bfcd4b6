"""The training-data operators against brute force, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm import (
    exact_dedup, line_dedup, mixing, passages, pieces, quality_rules, simhash, token_counts, token_files, vector_search,
)
from tarmac.llm.word_cache import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: The last three columns clash with names that operators use inside.
SCHEMA = "doc_id long, text string, source string, row string, size string, words string"


def _corpus() -> list[tuple]:
    """Documents with copies, near copies, shared passages, periodic text, odd characters, empty and NULL texts."""
    rnd = random.Random(3)
    words = [f"{rnd.choice('abcdefgh')}{rnd.randrange(500)}" for _ in range(300)] + ["The", "é", "ΟΔΟΣ", "x.", "don't", "日本"]
    blocks = [[rnd.choice(words) for _ in range(rnd.randint(30, 80))] for _ in range(6)]
    texts = [None, "", " \n\t", "one", "one ", "ab " * 90, "long " + "q" * 70_000]
    for i in range(70):
        parts = []
        for _ in range(rnd.randint(1, 3)):
            block = list(rnd.choice(blocks))
            if rnd.random() < 0.5:
                block[rnd.randrange(len(block))] = f"edit{i}"
            parts += [*block, *(rnd.choice(words) for _ in range(rnd.randint(0, 9)))]
        texts.append(rnd.choice([" ", "\n", "  "]).join(parts))
    texts += texts[10:16]
    return [(i, t, None if i % 5 == 0 else f"s{i % 4}", "a", "b", "c") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_files_round_trip(spark, docs, rows, none, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    manifest = token_files.write_token_files(docs, str(tmp_path), path, end_id=1)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_files.scan_token_files(manifest).collect()}
    model, start = Tokenizer.from_file(path), 0
    shards = [token_files.TokenShard(r["file"]) for r in manifest.collect()]
    for doc_id, text, *_ in rows:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        found = [x for x in (s.get(doc_id) for s in shards) if x is not None]
        assert len(found) == 1 and found[0].tolist() == ids
        start += len(ids)
    assert all(s.get(10**9 + i) is None for s in shards for i in range(200))
    assert token_files.scan_token_files(token_files.write_token_files(none, str(tmp_path), path, 1)).count() == 0


def test_token_files_keep_rows_without_or_with_the_same_id(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a"), (None, "b c"), (4, "d"), (4, "e f g")], "doc_id long, text string")
    manifest = token_files.write_token_files(docs, str(tmp_path), tokenizer_file("word_bpe_49k.json"), 1)
    got = token_files.scan_token_files(manifest).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in got) == [(0, 2), (0, 3), (4, 2), (4, 4)]


def test_exact_duplicates(docs, rows, none):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, i in g}
    assert {r["doc_id"]: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs).collect()} == want
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_exact_duplicates_tell_long_texts_apart_by_every_part(spark):
    # Made up for the test: long texts that share their beginning, their end or all of it.
    start, middle, end = ("badego" * 200, "mikuve" * 900, "wapoki" * 250)
    texts = {1: start + "x", 2: start + "y", 3: start + middle + end, 4: start + end, 5: f"{start} {middle}\n{end}", 6: start}
    got = exact_dedup.exact_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got} == {
        1: (1, 1), 2: (2, 1), 3: (5, 2), 4: (4, 1), 5: (5, 2), 6: (6, 1)}


def test_exact_duplicates_of_repeated_rows_keep_one(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "ab"), (2, "c")], "doc_id long, text string")
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r["text_sha256"][:4], r["group_size"]) for r in got if r["kept"]) == sorted(
        [(hashlib.sha256(b"ab").hexdigest()[:4], 3), (hashlib.sha256(b"c").hexdigest()[:4], 1)])


def test_copies_are_dropped_by_row_not_by_id(spark):
    long, other = (" ".join(f"{c}{i}" for i in range(200)) for c in "vw")
    docs = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (2, "ab"), (3, long), (3, other), (4, long + " "), (None, other), (None, "c"), (None, "d e")],
        "doc_id long, text string")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "").collect()
    assert Counter(map(tuple, exact)) == Counter([(1, "a b"), (4, long + " "), (3, other), (None, "c"), (None, "d e")])
    near = spark.createDataFrame(
        [(5, long), (5, other), (5, other), (6, long + " x"), (None, other + " x"), (None, "c"), (None, "c")],
        "doc_id long, text string")
    got = corpus_pipeline.drop_near_copies(spark, near, "").collect()
    assert Counter(map(tuple, got)) == Counter([(5, long), (5, other), (None, "c")])


def _fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, rows, none):
    prints = {r[0]: _fingerprint(r[1]) for r in rows}
    part = {i: i for i in prints}
    for _ in prints:
        new = {i: min(part[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if new == part:
            break
        part = new
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", part[i]) for i in prints}
    assert simhash.simhash_groups(none).count() == 0


def test_trie_join_finds_every_near_pair():
    rnd = np.random.default_rng(1)
    base = rnd.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = [np.bitwise_xor.reduce(np.uint64(1) << rnd.integers(0, 40, rnd.integers(0, 6)).astype(np.uint64)) for _ in range(400)]
    codes = np.unique(base[rnd.integers(0, 40, 400)] ^ np.array(flips, np.uint64))
    got = {(min(i, j), max(i, j)) for a, b in simhash.trie_pairs(codes, 20, 4) for i, j in zip(a.tolist(), b.tolist())}
    want = {(i, j) for i in range(codes.size) for j in range(i + 1, codes.size)
            if codes[i] >> np.uint64(44) == codes[j] >> np.uint64(44) and int(codes[i] ^ codes[j]).bit_count() <= 4}
    assert got == want and want


def test_mixing_meets_targets(docs, rows, none):
    source = {r[0]: r[2] for r in rows}
    got = mixing.mix_sources(docs).collect()
    taken, size, target = Counter(), Counter(), {}
    for r in got:
        assert r["size"] == len(WORD.findall(rows[r["doc_id"]][1] or "")) and 0 <= r["taken"] <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        size[source[r["doc_id"]]] += r["size"]
        target[source[r["doc_id"]]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 0.5 and target[s] <= 2 * size[s] + 1e-6 for s in size)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()))
    assert mixing.mix_sources(none).count() == 0
    copies = Counter(r["doc_id"] for r in mixing.repeat_documents(docs, mixing.mix_sources(docs)).collect())
    assert all(abs(copies[r["doc_id"]] - r["taken"] / r["size"]) <= 0.5 for r in got if r["size"])


def test_mix_repeats_each_row_by_its_own_count(spark):
    texts = [(None, "a b c"), (None, "d e f"), (None, "d e f"), (7, "g h"), (7, "i j k l"), (8, "m"), (None, None)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts], "doc_id long, text string, source string")
    for share in (1.0, 2.0):
        mixed = mixing.repeat_documents(docs, mixing.mix_sources(docs, share=share))
        want = Counter({row: n * int(share) for row, n in Counter(texts).items() if row[1]})
        assert Counter((r["doc_id"], r["text"]) for r in mixed.collect()) == want
    mixed = mixing.mix_sources(docs, share=1.5).collect()
    whole = sum(round(r["taken"] / r["size"]) for r in mixed if r["size"])
    assert mixing.repeat_documents(docs, mixing.mix_sources(docs, share=1.5)).count() == whole


def test_repeated_passages(docs, rows, none):
    texts = {r[0]: WORD.findall(r[1] or "") for r in rows}
    seen = Counter(tuple(w[i:i + 35]) for w in texts.values() for i in range(len(w) - 34))
    want = {}
    for doc_id, w in texts.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        want[doc_id] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r["doc_id"]: tuple(r)[1:] for r in passages.remove_repeated_passages(docs).collect()} == want
    assert any(n for _, n, _ in want.values())
    assert passages.remove_repeated_passages(none).count() == 0


def test_repeated_lines_leave_one_of_each_kind(spark, none):
    rnd = random.Random(2)
    line = " ".join(str(rnd.random()) for _ in range(12))
    texts = [line + "\nshort", "short\n" + line, line.replace("5", "4", 1), "else " * 9, None, "", line[::-1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_lines"], r["removed"]) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {0: (2, []), 1: (2, [0, 1]), 2: (1, [0]), 3: (1, []), 4: (1, []), 5: (1, []), 6: (1, [])}
    assert line_dedup.repeated_lines(none).count() == 0


def test_short_lines_repeat_too_but_blank_lines_stay(spark):
    texts = ["All rights reserved.\n\n* a", "x\n\nAll rights reserved.\n \t\r", "All rights reserved!\n* a\n\n* b", "版权所有\n版权所有"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = line_dedup.repeated_lines(docs)
    assert {r["doc_id"]: r["removed"] for r in found.collect()} == {0: [], 1: [2], 2: [0, 1], 3: [1]}
    clean = {r["doc_id"]: r["text"] for r in line_dedup.without_lines(docs, found).collect()}
    assert clean == {0: texts[0], 1: "x\n\n \t\r", 2: "\n* b", 3: "版权所有"}


def test_lines_of_rows_without_or_with_the_same_id(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(20)) for c in "pqr")
    texts = [(None, one), (None, f"{two}\n{three}\n{one}"), (4, f"{two}\n\nlast"), (4, "other"), (6, "same\n\nrow"), (6, "same\n\nrow")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = line_dedup.repeated_lines(docs)
    got = Counter((r["doc_id"], r["n_lines"], tuple(r["removed"])) for r in found.collect())
    assert got == Counter([(None, 1, ()), (None, 3, (2,)), (4, 3, (0,)), (4, 1, ()), (6, 3, ()), (6, 3, (0, 2))])
    clean = Counter(map(tuple, line_dedup.without_lines(docs, found).collect()))
    assert clean == Counter([(None, one), (None, f"{two}\n{three}"), (4, "\nlast"), (4, "other"), (6, "same\n\nrow"), (6, "")])


def test_pieces_match_the_original_library(docs, rows, none):
    import sentencepiece
    path = tokenizer_file("piece_bpe_32k.model")
    original = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_documents(docs, path)
    got = {r["doc_id"]: r for r in encoded.collect()}
    for doc_id, text, *_ in rows:
        assert got[doc_id]["ids"] == original.encode(text or "") and got[doc_id]["restored"]
    assert {r["doc_id"]: r["text"] for r in pieces.decode_documents(encoded, path).collect()} == {r[0]: r[1] or "" for r in rows}
    codec = pieces.PieceCodec(path)
    for text in ("a ", "  a  b ", " ", "   ", "▁x▁", "<s> </s> <0x41>", "\n\n\t"):
        assert codec.encode(text.encode()).tolist() == original.encode(text)
    assert codec.differences == 0
    assert pieces.encode_documents(none, path).count() == 0


def test_token_counts_follow_edits(docs, rows, none):
    path, rnd = tokenizer_file("byte_bpe_50k.json"), random.Random(1)
    model, counter = Tokenizer.from_file(path), token_counts.TokenCounter(path)
    model.encode_special_tokens = True
    some = ["a", "b", " ", "  ", "\n", "don't", "é", "!", "12", "日", "\x1c", "\xa0", "x'", ""]
    for _ in range(400):
        text = "".join(rnd.choice(some) for _ in range(rnd.randint(0, 400)))
        tree = token_counts.TokenTree.of(text, counter)
        for _ in range(3):
            at = rnd.randint(0, len(text))
            end, new = min(len(text), at + rnd.randint(0, 20)), "".join(rnd.choice(some) for _ in range(rnd.randint(0, 5)))
            want = text[:at] + new + text[end:]
            text, _ = tree.edit(text, (at, end, new), counter)
            assert text == want and tree.tokens == len(model.encode(text, add_special_tokens=False).ids)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.recount_after_edits(docs, path).collect()}
    assert got == {r[0]: len(model.encode(r[1] or "", add_special_tokens=False).ids) for r in rows}
    assert token_counts.recount_after_edits(none, path).count() == 0


def test_vector_search_equals_brute_force(spark):
    rnd = random.Random(4)
    data = [(i, [rnd.gauss(0, 0.2) for _ in range(8)]) for i in range(600)]
    data += [(600 + i, data[3][1]) for i in range(200)]
    odd = [(None, data[0][1]), (900, None), (950, [None, *data[0][1][1:]]), (1000, [math.nan, *data[0][1][1:]])]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in data]
    want = []
    for q, a in whole:
        if q % 50 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)[:5]
            want += [(q, n, i, -score) for n, (score, i) in enumerate(best, 1)]
    from pyspark.sql import functions as F
    vectors = table.select("vec_id", vector_search.whole_numbers().alias("v"))
    asks = F.col("vec_id") % 50 == 0
    assert sorted(map(tuple, vector_search.top_scores(vectors, asks).collect())) == want
    assert vector_search.top_scores(vectors.limit(0), asks).count() == 0
    assert vector_search.top_scores(vectors.where("vec_id in (0, 1)"), asks).count() == 1


def test_quality_rules_learn_from_labels(spark, none):
    rnd = random.Random(6)
    good = [" ".join(f"w{rnd.randrange(9999)}" for _ in range(rnd.randint(5, 90))) for _ in range(300)]
    bad = [" ".join([f"w{rnd.randrange(9)}"] * rnd.randint(20, 90)) for _ in range(150)]
    texts = [*good, *bad, None, ""]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, words string, score string")
    labels = spark.createDataFrame([*((i, int(i < 300)) for i in range(450)), (None, 1), (7, None)], "doc_id long, quality int")
    model = quality_rules.fit_rules(docs, labels)
    got = quality_rules.score_documents(docs, model).withColumn("held", quality_rules.held_out()).collect()
    assert len(got) == len(texts) and all(0 <= r["score"] <= 1 for r in got)
    tested = [r for r in got if r["held"] and r["doc_id"] < 450]
    assert sum(r["predicted"] == (r["doc_id"] < 300) for r in tested) > 0.95 * len(tested)
    unlearned = quality_rules.fit_rules(docs, labels.limit(0))
    assert {r["score"] for r in quality_rules.score_documents(docs, unlearned).collect()} == {0.5}
