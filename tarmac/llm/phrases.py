"""Phrases whose words occur together more often than apart, counted over a whole corpus.

Prefix-free parsing makes repeated text count once.  Text is cut into chunks
wherever the next words hash to a trigger value, so equal passages give equal
chunks, and each chunk reaches over the words of the next trigger.  The distinct
chunks with their frequencies are the dictionary; all counting is done there.  A
phrase belongs to the chunk in which it begins, so overlaps count once.

One that occurs often enough has only parts that do, so phrases of three words and
more are counted only if their parts passed.  Counts are summed by hash
first; those that reach the limit are marked in a bitmap of fixed size, which can
let a few rare phrases through but loses none.  The phrases that pass are then
counted exactly, as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.batches import read_table, rows_by_size, text_or_empty
from tarmac.llm.mphf import mix
from tarmac.llm.word_spans import WordSpans, text_bytes
from tarmac.sources.workdir import run_dir

MAX_WORDS = 4
#: One of so many places between words begins a new chunk.
CHUNK_WORDS = 24
#: Size of the bitmap of frequent phrases: 8 MB, whatever the corpus.
FILTER_BITS = 1 << 26
#: Lower-case letters for capitals, a line break for what ends a phrase, a space for other gaps.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[list(b".,;:!?\n\v\f\r")] = BREAK = 10
PLAIN[9] = GAP = 32


def _word_hashes(words: WordSpans) -> np.ndarray:
    """A hash of each word that depends on nothing but the word."""
    known = np.array([xxhash.xxh3_64_intdigest(w) for w in words.vocabulary.cast(pa.binary()).to_pylist()], np.uint64)
    return known[words.codes] if known.size else np.zeros(0, np.uint64)


def _sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that begin at each place."""
    out = hashes
    for k in range(1, n):
        out = mix(out[:-1], 11) + hashes[k:]
    return out


def chunk_dictionary(docs: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Distinct chunks of all texts with their frequency ``times``, stored once.

    ``chunk`` holds lower-cased words, with a line break where no phrase reaches
    across.  Phrases that begin in its first ``own`` words are its own, and the
    words behind them belong to the next chunk.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for big in batches for part in rows_by_size(big, "text")):
            data, offsets = text_bytes(batch.column("text"))
            data = PLAIN[data]
            kept = np.ones(data.size, bool)
            kept[1:] = (data[1:] != GAP) | (data[:-1] != GAP) & (data[:-1] != BREAK)
            data, offsets = data[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]
            words = WordSpans(data, offsets)
            n = words.codes.size
            if not n:
                continue
            begins = np.zeros(n + 1, bool)
            begins[words.first] = True
            if n >= max_words:
                triggers = np.flatnonzero(_sequence_hashes(_word_hashes(words), max_words - 1) % np.uint64(CHUNK_WORDS) == 0)
                begins[triggers] = True
            start = np.flatnonzero(begins)
            own, start = np.diff(start), start[:-1]
            last = np.minimum(start + own + max_words - 1, words.first[words.doc[start] + 1]) - 1
            text, spans = data.tobytes(), zip(words.starts[start].tolist(), words.ends[last].tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(words.doc[start])), pa.array(own, pa.int32()),
                 pa.array([text[s:e] for s, e in spans], pa.binary()).cast(pa.string())], names=["lang", "own", "chunk"])

    folder = run_dir(docs.sparkSession, "phrase-chunks")
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    (rows.mapInArrow(cut, "lang string, own int, chunk string").groupBy("lang", "own", "chunk")
     .agg(F.count(F.lit(1)).alias("times")).write.option("compression", "zstd").parquet(folder))
    return docs.sparkSession.read.parquet(folder)


class _Phrases:
    """The phrases of a batch of chunks, by the place of their first word."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = text_bytes(batch.column("chunk"))
        self.text, self.words = data, WordSpans(data, offsets)
        doc, first = self.words.doc, self.words.first[:-1]
        langs = batch.column("lang").dictionary_encode()
        self.lang, self.langs = langs.indices.to_numpy(zero_copy_only=False)[doc], langs.dictionary
        seeds = np.array([xxhash.xxh3_64_intdigest(x, 7) for x in langs.dictionary.to_pylist()], np.uint64)
        self.hashes = _word_hashes(self.words) + seeds[self.lang]
        self.times = batch.column("times").to_numpy()[doc]
        #: Words with the same number may form a phrase.
        self.piece = np.cumsum(data == BREAK)[self.words.starts] + doc
        self.own = np.flatnonzero(np.arange(doc.size) < (first + batch.column("own").to_numpy())[doc])

    def of(self, n: int, frequent: np.ndarray | None, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of own phrases of ``n`` words whose parts of ``parts`` words are all marked as frequent."""
        at = self.own[self.own + n <= self.piece.size]
        at = at[self.piece[at] == self.piece[at + n - 1]]
        if frequent is not None and at.size:
            bit = _sequence_hashes(self.hashes, parts) % np.uint64(FILTER_BITS)
            marked = (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            for k in range(n - parts + 1):
                at = at[marked[at + k]]
        return at, _sequence_hashes(self.hashes, n)[at] if at.size else np.zeros(0, np.uint64)


def _mark_frequent(chunks: DataFrame, sizes: tuple[int, ...], min_count: int, bitmap: np.ndarray) -> None:
    """Mark phrases of these numbers of words that occur ``min_count`` times; those of three words or more need marked parts."""
    marked = chunks.sparkSession.sparkContext.broadcast(bitmap)

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = _Phrases(batch)
            for n in sizes:
                at, hashes = phrases.of(n, marked.value if n > 2 else None, n - 1)
                group, distinct = pd.factorize(hashes.view(np.int64))
                times = np.bincount(group, phrases.times[at], distinct.size).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(times)], names=["h", "times"])

    bit = F.pmod("h", F.lit(FILTER_BITS)) + 1
    marks = (chunks.mapInArrow(hash_phrases, "h long, times long").groupBy("h").agg(F.sum("times").alias("times"))
             .where(F.col("times") >= min_count).select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    for part, bits in marks.collect():  # the bitmap's size bounds what comes here
        bitmap[(part - 1) * len(bits):part * len(bits)] |= np.frombuffer(bits, np.uint8)


def phrase_counts(chunks: DataFrame, min_count: int, max_words: int = MAX_WORDS) -> DataFrame:
    """All phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language; stored once.

    Columns ``lang, words`` (their number), ``phrase, times``.
    """
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for sizes in ((1, 2), *((n,) for n in range(3, max_words + 1))):
        _mark_frequent(chunks, sizes, min_count, bitmap)
    frequent = chunks.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = _Phrases(batch)
            words, text = phrases.words, phrases.text.tobytes()
            for n in range(1, max_words + 1):
                at, _ = phrases.of(n, frequent.value, n)
                # Numbered word by word, so that equal numbers mean equal phrases.
                group = phrases.lang[at].astype(np.int64)
                for k in range(n):
                    group = pd.factorize(group * len(words.vocabulary) + words.codes[at + k])[0].astype(np.int64)
                distinct, first = np.unique(group, return_index=True)
                first = at[first]
                times = np.bincount(group, phrases.times[at], distinct.size).astype(np.int64)
                spans = zip(words.starts[first].tolist(), words.ends[first + n - 1].tolist())
                yield pa.RecordBatch.from_arrays(
                    [phrases.langs.take(pa.array(phrases.lang[first])), pa.array(np.full(first.size, n), pa.int32()),
                     pa.array([text[s:e] for s, e in spans], pa.binary()).cast(pa.string()), pa.array(times)],
                    names=["lang", "words", "phrase", "times"])

    folder = run_dir(chunks.sparkSession, "phrase-counts")
    (chunks.mapInArrow(count, "lang string, words int, phrase string, times long").groupBy("lang", "words", "phrase")
     .agg(F.sum("times").alias("times")).where(F.col("times") >= min_count).write.parquet(folder))
    return chunks.sparkSession.read.parquet(folder)


def _parts(name: str, first: Column, length: Column) -> Column:
    """Words of the phrase from ``first`` on (from 1), joined again."""
    return F.array_join(F.slice(F.split(name, " "), first, length), " ")


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """Rank phrases of two to four words by how firmly their words belong together, per language.

    A phrase that occurs ``a`` times is cut in two wherever possible; with ``l``
    and ``r`` occurrences of the parts, ``2000000 * a / (l + r)``, rounded down, is
    the score of the cut, and the lowest one counts (of equal ones the first).
    Phrases that lie in a longer one with at least ``covered_percent`` of their
    occurrences are left out.  Phrases do not reach across punctuation or line
    breaks.  Returns the ``top`` of each language: ``lang, rank, phrase, a, l, r,
    n`` (words of the language), ``score``.  A NULL language reads ``und``; NULL and
    empty texts have no words; repeated rows count as often as they occur; other
    columns are ignored.
    """
    chunks = chunk_dictionary(docs)
    counts = phrase_counts(chunks, min_count)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    longer = counts.where("words > 1").select("lang", "words", "phrase", F.col("times").alias("a"))
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", _parts("phrase", F.lit(1), F.col("k")).alias("left"), _parts("phrase", F.col("k") + 1, F.col("words")).alias("right"))
    sides = [counts.select("lang", F.col("phrase").alias(side), F.col("times").alias(side[0])) for side in ("left", "right")]
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")
    scored = (cuts.join(sides[0], ["lang", "left"]).join(sides[1], ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inside = longer.where("words > 2").select("lang", "words", "phrase", F.col("a").alias("around")).withColumn(
        "size", F.explode(F.sequence(F.lit(2), F.col("words") - 1))).withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    covered = inside.groupBy("lang", _parts("phrase", F.col("at"), F.col("size")).alias("phrase")).agg(F.max("around").alias("around"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(
        f"around is null or cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {covered_percent}")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The firmest 2000 phrases of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
