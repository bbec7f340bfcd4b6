"""Periodic runs against a search that tries every period at every word, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from tarmac.llm.periodic_runs import periodic_runs, run_digests


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            smaller = any(all(words[i] == words[i + p] for i in range(start, end - p)) for p in range(1, q))
            if end - start >= max(6, 4 * q) and not smaller:
                found.append((start, end - start, q))
            start = end - q + 1
    return sorted(found)


def made_up_texts(n: int) -> list[str | None]:
    rnd = random.Random(8)
    texts = [None, "", " \n", "a", "a " * 5, "a\t" * 6, "a b " * 4, "é 日 " * 9, "a a " * 7, "x" * 70_000, "x y z " * 20_000]
    for _ in range(n):
        words = []
        for _ in range(rnd.randint(0, 6)):
            part = [rnd.choice("abc"[:rnd.randint(1, 3)]) for _ in range(rnd.randint(1, rnd.choice([3, 9, 40])))]
            words += (part * rnd.randint(1, 9))[:rnd.randint(1, 300)]
            words += [rnd.choice("abcdefgh") for _ in range(rnd.randint(0, 5))]
        texts.append(rnd.choice([" ", "\n", "  "]).join(words))
    return [*texts, *texts[:20]]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts(150)


def test_runs_match_every_period_tried_at_every_word(spark, texts):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, key int").repartition(3)
    found = periodic_runs(docs).cache()
    digests = {r["doc_id"]: r for r in run_digests(found).collect()}
    got = {r["doc_id"]: r for r in found.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 60_000, 3)] if len(words) == 60_000 else every_run(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs and got[i]["n_words"] == len(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        assert got[i]["collapsed_text"].encode() == kept
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
        assert tuple(digests[i]) == (
            i, len(runs), start, length, period, length and 1000 * length // period,
            hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_rows_without_or_with_the_same_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 7), (None, "b"), (3, "c " * 8), (3, None)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, len(r["runs"])) for r in periodic_runs(docs).collect()) == [(0, 0), (0, 1), (3, 0), (3, 1)]
    assert periodic_runs(docs.limit(0)).count() == 0
