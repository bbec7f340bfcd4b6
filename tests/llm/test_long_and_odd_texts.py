"""Similar lines against all pairs, odd words and very long texts, and columns of any name; all texts are made up."""

from __future__ import annotations

import random
import time
from itertools import combinations

from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm import line_dedup, token_counts, token_files
from tarmac.llm.word_cache import WordCache, tokenizer_file


def test_similar_lines_match_a_comparison_of_all_pairs(spark):
    rnd = random.Random(12)
    lines = []
    for _ in range(120):
        line = "".join(rnd.choice("abcdefgh ") for _ in range(rnd.randint(20, 160))).strip() + "x"
        lines.append(line)
        for _ in range(rnd.randint(0, 3)):
            at = rnd.randrange(len(line))
            lines.append(line[:at] + rnd.choice("xyz") + line[at + rnd.randint(0, 1):])
    shingles = [{line[i:i + 8] for i in range(len(line) - 7)} for line in lines]
    root = list(range(len(lines)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(lines)), 2):
        if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j]):
            root[max(find(i), find(j))] = min(find(i), find(j))
    want = {i for i in range(len(lines)) if find(i) != i}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"] for r in line_dedup.repeated_lines(docs).where("size(removed) > 0").collect()}
    assert len(want) > 50 and got <= want and len(got) >= 0.9 * len(want)


def test_words_with_special_marks_and_capitals_keep_their_ids():
    path = tokenizer_file("word_bpe_49k.json")
    fast, model, rnd = WordCache(path), Tokenizer.from_file(path), random.Random(2)
    bits = ["<|", "Hello", "World", "TARİHİ", "İ", ".", "!", " ", " ", "\n", "é", "É", "ß", "don't", "12", "<|endoftext|>", "日本", "ΟΔΟΣ"]
    for _ in range(5000):
        text = "".join(rnd.choice(bits) for _ in range(rnd.randint(1, 9)))
        ids = fast.encode(text.encode())
        width = fast.width
        assert [int.from_bytes(ids[i:i + width], "little") for i in range(0, len(ids), width)] == model.encode(
            text, add_special_tokens=False).ids, repr(text)


def test_a_document_is_found_by_its_key_in_one_shard(spark, tmp_path):
    docs = spark.createDataFrame([(i * 3, f"text {i}") for i in range(200)] + [(None, "none")], "doc_id long, text string").repartition(4)
    path = tokenizer_file("word_bpe_49k.json")
    manifest = token_files.write_token_files(docs, str(tmp_path), path, 1)
    model = Tokenizer.from_file(path)
    for key in (0, 3, 300, 597):
        want = [*model.encode(f"text {key // 3}", add_special_tokens=False).ids, 1]
        assert token_files.read_document(manifest, key).tolist() == want
    assert token_files.read_document(manifest, 1) is None and token_files.read_document(manifest, 10**6) is None


def test_edits_of_very_long_texts_take_linear_time():
    counter = token_counts.TokenCounter(tokenizer_file("byte_bpe_50k.json"))
    start = time.process_time()
    assert token_counts.personal_data("a" * 1_000_000) == []
    text = "write to some.one@example.org or call 0049 30 1234567, thanks\n" * 20_000
    edits = token_counts.personal_data(text)
    tree = token_counts.TokenTree.of(text, counter)
    after, encoded = tree.edit_all(text, edits, counter)
    assert time.process_time() - start < 60 and len(edits) == 40_000
    assert after == "write to <MAIL> or call <NUMBER>, thanks\n" * 20_000 and encoded <= len(after)
    assert tree.tokens == len(counter.tokenizer.encode(after, add_special_tokens=False).ids)


def test_the_pipeline_keeps_columns_of_any_name(spark, tmp_path):
    rnd = random.Random(9)
    good = [" ".join(f"w{rnd.randrange(9999)}" for _ in range(rnd.randint(5, 90))) for _ in range(200)]
    bad = [" ".join([f"w{rnd.randrange(9)}"] * rnd.randint(20, 90)) for _ in range(100)]
    rows = [(i, t, f"s{i % 3}", "en", 7.5, "mine", i % 2) for i, t in enumerate([*good, *bad, *good[:20]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score double, label string, predicted int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(300)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.where("doc_id < 200").count() > 190 and kept.where("doc_id between 200 and 299").count() < 10
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert final.count() > 0 and final.where("doc_id >= 300").count() == 0  # copies of documents with smaller ids
