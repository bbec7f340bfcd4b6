"""Stretches of text that repeat a few words over and over.

A run is a stretch of words whose words ``q`` apart are identical, for its
smallest period ``q``, that covers at least four periods and six words, and
that no neighbouring word extends.  Runs are found by pattern matching inside
each document:

1. Suffixes whose first words occur again in their document are sorted by
   prefix doubling.  All places of a block of 4, 8, 16, ... words then form one
   range of the suffix array.
2. Blocks at regular places ask for their nearest occurrences on either side.
   A wavelet matrix over the suffix array answers all these range-successor
   queries together.
3. An occurrence no further away than the block is long starts a progression
   whose step is the period.  A run of at least four periods always holds such
   a block, and as the occurrence is the nearest one, the step is the smallest
   period.
4. Each candidate is extended word by word to its full length.

All work is done within single documents and grows with their length, so the
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import rows_by_size, text_or_empty
from tarmac.llm.word_spans import WordSpans

MIN_WORDS, MIN_PERIODS = 6, 4
#: Words in the shortest block; it finds periods up to its own length.
BLOCK = 4
#: Text searched at once; a longer document is searched alone.
BATCH_BYTES = 1 << 20
RUNS = "array<struct<start: long, length: long, period: long>>"


class WaveletMatrix:
    """Counts and selects values in ranges of an array, for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(values.size).bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            zeros_before = np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)
            self.levels.append((bit, zeros_before))
            values = np.concatenate([values[~ones], values[ones]])

    def count_below(self, lo: np.ndarray, hi: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values in ``[lo, hi)`` are smaller than ``value``."""
        count = np.zeros(lo.size, np.int64)
        for bit, zeros in self.levels:
            zlo, zhi, total = zeros[lo], zeros[hi], zeros[-1]
            one = (value >> bit & 1).astype(bool)
            count += np.where(one, zhi - zlo, 0)
            lo, hi = np.where(one, total + lo - zlo, zlo), np.where(one, total + hi - zhi, zhi)
        return count

    def select(self, lo: np.ndarray, hi: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The ``nth`` smallest value (from 0) in ``[lo, hi)``."""
        value = np.zeros(lo.size, np.int64)
        for bit, zeros in self.levels:
            zlo, zhi, total = zeros[lo], zeros[hi], zeros[-1]
            one = nth >= zhi - zlo
            value |= one.astype(np.int64) << bit
            nth = np.where(one, nth - (zhi - zlo), nth)
            lo, hi = np.where(one, total + lo - zlo, zlo), np.where(one, total + hi - zhi, zhi)
        return value


def _repeated_blocks(codes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``BLOCK`` words occur again in the same document, and a number for these words."""
    n = codes.size - BLOCK + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    name = doc * (int(codes.max()) + 1) + codes
    for width in (1, 2):
        name = pd.factorize(name)[0].astype(np.int64)
        name = name[:-width] * codes.size + name[width:]
    inside = np.flatnonzero(doc[:n] == doc[BLOCK - 1:])
    name = pd.factorize(name[inside])[0]
    again = np.bincount(name)[name] > 1
    return inside[again], name[again].astype(np.int64)


def _candidates(codes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches ``[start, end)`` that have the period found for them."""
    places, name = _repeated_blocks(codes, doc)
    m, width = places.size, BLOCK
    if not m:
        return places, places, places
    index = np.full(codes.size + 1, -1)
    index[places] = np.arange(m)
    rank, suffixes, asked = name, np.arange(m), []
    partner = np.full(m, -1)  # what follows a block: its rank, or -1 if it occurs only once
    while True:
        key = rank * (m + 1) + partner + 1
        suffixes = np.argsort(key, kind="stable")
        ordered = key[suffixes]
        head = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        starts = np.flatnonzero(head)
        group = np.cumsum(head) - 1
        size = np.diff(np.append(starts, m))
        rank, last = np.empty(m, np.int64), np.empty(m, np.int64)
        rank[suffixes], last[suffixes] = starts[group], (starts + size)[group]
        # Suffixes that are told apart already keep their place: nothing of theirs is shared.
        shared = last - rank > 1
        whole = shared & ((width == BLOCK) | (partner >= 0))
        asks = np.flatnonzero(whole & (places % (2 if width == BLOCK else width) == 0))
        asked.append((asks, rank[asks], last[asks], np.full(asks.size, width)))
        if not whole.any():
            break
        follow = np.minimum(places + width, codes.size)
        follow = np.where(whole, index[follow], -1)
        there = (follow >= 0) & (doc[places[follow]] == doc[places])
        partner = np.where(there & whole[follow], rank[follow], -1)
        width *= 2
    block, lo, hi, width = (np.concatenate(x) for x in zip(*asked))
    matrix = WaveletMatrix(suffixes)
    nth = matrix.count_below(lo, hi, block)
    found = []
    for step in (1, -1):
        there = (nth + step >= 0) & (nth + step < hi - lo)
        a, b = places[block[there]], places[matrix.select(lo[there], hi[there], nth[there] + step)]
        period = np.abs(b - a)
        near = period <= width[there]
        found.append((np.minimum(a, b)[near], (np.maximum(a, b) + width[there])[near], period[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _same_for(codes: np.ndarray, at: int, period: int, limit: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step``, equal the word a period earlier; at most ``limit``."""
    done, size = 0, 64
    while done < limit:
        n = min(size, limit - done)
        lo = at + done if step > 0 else at - done - n + 1
        differs = codes[lo:lo + n] != codes[lo - period:lo - period + n]
        if differs.any():
            return done + int(np.argmax(differs[::step]))
        done, size = done + n, size * 4
    return done


def find_runs(words: WordSpans) -> np.ndarray:
    """All runs of a batch as rows ``document, start, length, period``, in the order of documents and places."""
    codes, runs, last = words.codes, [], (0, 0)
    start, end, period = _candidates(codes, words.doc)
    order = np.lexsort((start, period))
    for s, e, q in zip(start[order].tolist(), end[order].tolist(), period[order].tolist()):
        if last[0] == q and s < last[1] - q:
            continue  # inside the run that was extended last
        doc = words.doc[s]
        lo, hi = int(words.first[doc]), int(words.first[doc + 1])
        e += _same_for(codes, e, q, hi - e, 1)
        s -= _same_for(codes, s + q - 1, q, s - lo, -1)
        last = q, e
        if e - s >= max(MIN_WORDS, MIN_PERIODS * q):
            runs.append((doc, s - lo, e - s, q))
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def _collapsed(words: WordSpans, runs: np.ndarray) -> pa.Array:
    """Each document's words without those that a run repeats, joined by single spaces."""
    change = np.zeros(words.codes.size + 1, np.int64)
    at = words.first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, at + runs[:, 3], 1)
    np.add.at(change, at + runs[:, 2], -1)
    kept = np.cumsum(change[:-1]) == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[words.first]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.words.filter(pa.array(kept))), " ")


def periodic_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Find the runs of each document and collapse them to their first period.

    Returns ``<key>, n_words, runs, collapsed_text``, one row for each row of
    ``docs``; ``runs`` is ordered by start, then period, and counts words from
    0.  Words that a run holds after its first period are left out of
    ``collapsed_text``.  NULL counts as the empty text, which has no runs.
    Rows that share a key, or have none, are documents of their own; other
    columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for big in batches for part in rows_by_size(big, "text", BATCH_BYTES)):
            words = WordSpans.of(batch.column("text"))
            runs = find_runs(words)
            ends = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1))
            fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.diff(words.first)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields), _collapsed(words, runs)],
                names=[key, "n_words", "runs", "collapsed_text"])

    rows = docs.select(F.col(key).cast("long").alias("key"), text_or_empty(text).alias("text"))
    return rows.mapInArrow(search, f"`{key}` long, n_words long, runs {RUNS}, collapsed_text string")


def run_digests(runs: DataFrame) -> DataFrame:
    """One row per document: its longest run, and checksums of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one with the shorter
    period.  Documents without runs have NULLs there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(F.lit(""))
    return runs.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("m"), F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("m.s")).alias("start"), F.col("m.length").alias("length"), (-F.col("m.p")).alias("period"),
        F.expr("1000 * m.length div -m.p").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
