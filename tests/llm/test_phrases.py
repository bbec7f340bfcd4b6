"""Collocations against counts of every phrase at every word, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tarmac.llm.phrases import collocations


def every_phrase(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        longer = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in longer.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if not any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in longer.items()):
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def test_collocations_match_counts_of_every_phrase(spark):
    rnd = random.Random(6)
    words = [f"{c}{i}" for c in "abc" for i in range(12)] + ["The", "THE", "é", "日本", "don't", "x\x1cy"]
    fixed = ["new york city hall", "once upon a time", "a0 a0 a0 a0 a0", "é 日本"]
    texts = [None, "", " .\n", "one", "long " * 3000, "z." * 50]
    for _ in range(150):
        parts = [rnd.choice(fixed) if rnd.random() < 0.3 else rnd.choice(words) for _ in range(rnd.randint(1, 90))]
        texts.append("".join(p + rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]) for p in parts))
    texts += [texts[20]] * 40
    rows = [(i, t, rnd.choice(["en", "en", "de", None, "und"])) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n int, phrase string").repartition(4)
    for min_count, top in ((30, 2000), (4, 25)):
        got = sorted(map(tuple, collocations(docs, min_count, top).collect()))
        want = every_phrase(rows, min_count, top)
        assert got == want and len(want) > 10


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
