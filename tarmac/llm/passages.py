"""Removal of word passages that occur more than once in a corpus.

Every window of ``WINDOW`` words is checked against all others, however far
apart, by hashes.  A window's anchor is the smallest hash among its short word
groups; neighbouring windows with the same anchor form a factor, and equal text
gives equal factors wherever it stands.  Factors are grouped by anchor:

* A factor that occurs again as a whole marks all its windows as repeated.
* A factor whose anchor occurs elsewhere in other surroundings lies at the
  boundary of a repeated passage.  Only for these are single windows compared.
* A factor whose anchor occurs nowhere else has no repeated window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.batches import read_table, rows_by_size, text_or_empty
from tarmac.llm.word_hashes import BatchWords
from tarmac.sources.workdir import run_dir

WINDOW = 35
#: Words in the groups that anchors are chosen from.
GROUP = 8
ROW = ("id", "text_key")


def window_anchors(words: BatchWords, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor of every window that lies inside one document."""
    n = words.hashes.size
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n - GROUP + 1)
    lowest, width, span = words.sequence_hashes(at, at + GROUP, short=True), 1, window - GROUP + 1
    while width < span:
        step = min(width, span - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    ends = np.repeat(words.first[1:], np.diff(words.first))
    starts = np.arange(n - window + 1)
    inside = starts + window <= ends[starts]
    return starts[inside], lowest[inside]


def _factors(docs: DataFrame, window: int) -> DataFrame:
    """All factors: row key, ``start`` word, ``n`` windows, ``anchor``, hash of the ``whole``, ``inner`` repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for big in batches for part in rows_by_size(big, "text")):
            words = BatchWords(batch.column("text"))
            starts, anchors = window_anchors(words, window)
            if not starts.size:
                continue
            doc = np.searchsorted(words.first, starts, "right") - 1
            new = np.ones(starts.size, bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
            head = np.flatnonzero(new)
            n = np.diff(np.append(head, starts.size))
            first = starts[head]
            # A factor of periodic text can hold the same window twice.
            hashes, factor = words.sequence_hashes(starts, starts + window), np.cumsum(new) - 1
            order = np.argsort(hashes, kind="stable")
            twice = (hashes[order[1:]] == hashes[order[:-1]]) & (factor[order[1:]] == factor[order[:-1]])
            inner = np.zeros(head.size, bool)
            inner[factor[order[1:][twice]]] = True
            rows = pa.array(doc[head])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(rows) for c in ROW]
                + [pa.array((first - words.first[doc[head]]).astype(np.int32)), pa.array(n.astype(np.int32)),
                   pa.array(anchors[head].view(np.int64)),
                   pa.array(words.sequence_hashes(first, first + n + window - 1).view(np.int64)), pa.array(inner)],
                names=[*ROW, "start", "n", "anchor", "whole", "inner"])

    return docs.select(*ROW, "text").mapInArrow(
        run, "id long, text_key long, start int, n int, anchor long, whole long, inner boolean")


def _single_windows(docs: DataFrame, window: int) -> DataFrame:
    """Anchor and hash of each window of the factors listed in ``open`` (``start, n, asks``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for big in batches for part in rows_by_size(big, "text")):
            words = BatchWords(batch.column("text"))
            opened = batch.column("open")
            fields = opened.flatten()
            doc = np.repeat(np.arange(batch.num_rows), opened.value_lengths().to_numpy(zero_copy_only=False))
            start, n, asks = (fields.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            each = np.repeat(np.arange(n.size), n)
            at = start[each] + np.arange(each.size) - np.repeat(np.cumsum(n) - n, n)
            first = at + words.first[doc[each]]
            rows = pa.array(doc[each])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(rows) for c in ROW]
                + [pa.array(at.astype(np.int32)), pa.array(asks[each].astype(bool)),
                   pa.array(words.sequence_hashes(first, first + window, short=True).view(np.int64)),
                   pa.array(words.sequence_hashes(first, first + window).view(np.int64))],
                names=[*ROW, "start", "asks", "h1", "h2"])

    return docs.select("doc_id", *ROW, "text", "open").mapInArrow(
        run, "id long, text_key long, start int, asks boolean, h1 long, h2 long")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, with_text: bool = False) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words occurring more than once.

    Windows are judged on the input, all copies of a passage go, and a window
    may repeat inside one document.  Returns ``doc_id, n_words, n_removed,
    kept_sha256`` (of the kept words, joined by single spaces), and
    ``kept_text`` if ``with_text``.  NULL and empty texts have no words.  Rows
    that share an id, or have none, are judged as documents of their own.
    """
    spark = docs.sparkSession
    # Id and text together tell rows apart; rows equal in both have equal results.
    base = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).select(
        "doc_id", F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("doc_id", "text").alias("text_key"), "text")
    folder = run_dir(spark, "factors")
    _factors(base, window).write.parquet(folder)
    factors = spark.read.parquet(folder)

    anchors = factors.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("uses"), (F.min("whole") != F.max("whole")).alias("mixed"))
    # Written once, as it is small beside all factors and read several times.
    met_folder = run_dir(spark, "factors")
    factors.drop("inner").join(anchors.where("uses > 1").drop("uses"), "anchor").write.parquet(met_folder)
    met = spark.read.parquet(met_folder)
    # Where surroundings differ: factors repeated as a whole are settled, but one of each kind stays to compare with.
    mixed = met.where("mixed").drop("mixed")
    kinds = mixed.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("same"), F.min("text_key").alias("speaker"))
    sorted_out = mixed.join(kinds, ["anchor", "whole"])
    whole = met.where("not mixed").select(*ROW, "start", "n").union(sorted_out.where("same > 1").select(*ROW, "start", "n"))
    opened = sorted_out.where("same = 1 or text_key = speaker").select(*ROW, "start", "n", (F.col("same") == 1).alias("asks"))
    inner = factors.where("inner").select(*ROW, "start", "n", F.lit(True).alias("asks"))
    # A factor listed twice would meet itself.
    per_row = (opened.union(inner).groupBy(*ROW, "start", "n").agg(F.max("asks").alias("asks"))
               .groupBy(*ROW).agg(F.collect_list(F.struct("start", "n", "asks")).alias("open")))
    # Both joins with the texts ask for the same columns, so that Spark moves the texts once.
    windows = _single_windows(base.join(per_row, list(ROW)), window)
    repeated = windows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    single = windows.where("asks").join(repeated, ["h1", "h2"], "left_semi").select(*ROW, "start", F.lit(1).alias("n"))
    spans = whole.union(single).groupBy(*ROW).agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for big in batches for part in rows_by_size(big, "text")):
            out = []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                words = text.as_buffer().to_pybytes().split()
                kept = words
                if found.is_valid:
                    start, n = (found.values.field(i).to_numpy(zero_copy_only=False) for i in range(2))
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n + window - 1, -1)
                    kept = list(compress(words, (np.cumsum(change) == 0).tolist()))
                clean_text = b" ".join(kept)
                out.append((len(words), len(words) - len(kept), hashlib.sha256(clean_text).hexdigest(),
                            clean_text.decode() if with_text else None))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
            names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]
            size = 5 if with_text else 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns][:size], names=names[:size])

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return base.join(spans, list(ROW), "left").select("doc_id", *ROW, "text", "spans").mapInArrow(clean, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of 35 words removed from all documents."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"))
