"""Removal of lines that nearly repeat, by MinHash.

Each line is the set of its character shingles.  The smallest value of each of
many hash functions over all its shingles gives a signature; lines that agree in
a whole band of them become candidates.  Candidates are verified by their exact Jaccard similarity, links
are joined by distributed union-find, and one line per component stays.  Lines
shorter than a shingle are linked as exact copies only, by the hash of the
whole line.  Blank lines always stay.

Within a band, every line is first compared with one other, the band's head.
Only lines that no link connects to their head go on to be compared with the
rest of their band, so a large group of similar lines costs a few comparisons
each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.batches import number_equal_rows, read_table, rows_by_size, text_or_empty
from tarmac.llm.components import connected_components
from tarmac.llm.mphf import mix
from tarmac.llm.word_hashes import BYTE_VALUES, SPACE, Powers
from tarmac.sources.workdir import materialize, run_dir

#: Bytes in a shingle, bands of a signature and minima in a band: at a similarity of 0.8, 98.5 % of pairs meet.
SHINGLE, BANDS, MINIMA = 8, 8, 4
#: Id and text together tell rows apart; rows equal in both are copies of one another.
ROW = ("id", "text_key")
_POWERS = Powers(0xC2B2AE3D27D4EB4F)
#: Odd factors that make one hash function each out of a shingle's hash.
FACTORS = mix(np.arange(BANDS * MINIMA), 13) | np.uint64(1)


def line_signatures(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole-line hashes of byte ranges, and which ranges have band hashes, and these (ranges by bands).

    Bands are made for the first of equal ranges, if it is at least one shingle long.
    """
    power, inverse = _POWERS.get(data.size + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * power[:-1], dtype=np.uint64)])
    whole = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64), 11)
    banded = np.zeros(whole.size, bool)
    banded[np.unique(whole, return_index=True)[1]] = True
    banded &= end - start >= SHINGLE
    start, end = start[banded], end[banded]
    count = end - start - SHINGLE + 1
    first = np.cumsum(count) - count
    at = np.arange(count.sum()) - np.repeat(first - start, count)
    shingle = mix((sums[at + SHINGLE] - sums[at]) * inverse[at], 12)
    bands = np.zeros((start.size, BANDS), np.uint64)
    for i, factor in enumerate(FACTORS if start.size else ()):
        band = i % BANDS
        bands[:, band] = mix(bands[:, band] ^ np.minimum.reduceat(shingle * factor, first), 20)
    return whole, banded, bands ^ mix(np.arange(BANDS), 30)


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id")


def _text_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty()).alias("text_key")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank: row key, ``line, whole, bands`` (empty for copies within a batch)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for big in batches for part in rows_by_size(big, "text", 1 << 20)):
            texts = [t.as_buffer().to_pybytes() for t in batch.column("text")]
            data = np.frombuffer(b"\n".join(texts), np.uint8)
            breaks = np.flatnonzero(data == 10)
            start, end = np.concatenate([[0], breaks + 1]), np.append(breaks, data.size)
            first_line = np.cumsum([0, *(t.count(b"\n") + 1 for t in texts)])
            filled = np.concatenate([[0], np.cumsum(~SPACE[data])])
            number = np.flatnonzero(filled[end] > filled[start])
            if not number.size:
                continue
            doc = np.searchsorted(first_line, number, "right") - 1
            whole, banded, bands = line_signatures(data, start[number], end[number])
            sizes = np.where(banded, BANDS, 0)
            rows = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows) for c in ROW), pa.array((number - first_line[doc]).astype(np.int32)),
                 pa.array(whole.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)),
                                          pa.array(bands.ravel().view(np.int64)))],
                names=[*ROW, "line", "whole", "bands"])

    return docs.select(*ROW, "text").mapInArrow(run, "id long, text_key long, line int, whole long, bands array<long>")


def _similar(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``a, b, near``: whether the Jaccard similarity of the lines' shingles reaches ``least``."""
    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, last, last_set = [], None, set()
            for a, b in zip(batch.column("text_a"), batch.column("text_b")):
                x, y = a.as_buffer().to_pybytes(), b.as_buffer().to_pybytes()
                if y != last:
                    last, last_set = y, {y[i:i + SHINGLE] for i in range(len(y) - SHINGLE + 1)}
                own = {x[i:i + SHINGLE] for i in range(len(x) - SHINGLE + 1)}
                shared = len(own & last_set)
                near.append(shared >= least * (len(own) + len(last_set) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(near, pa.bool_())],
                                             names=["a", "b", "near"])

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long, near boolean")


def repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Find the lines of each document that nearly repeat a line that stays.

    Returns ``doc_id, n_lines, removed, text_key, copy`` for every row, where
    ``removed`` has line numbers from 0, in order.  Of a component of similar
    lines, the one with the smallest document id and line number among the
    copies of one text stays.  Blank lines always stay.  NULL texts count as
    empty, which is one line.  Rows that share an id, or have none, are
    documents of their own, told apart by ``text_key``; ``copy`` counts rows
    equal in id and text from 1, and only the first can keep lines.
    """
    spark = docs.sparkSession
    base = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _id(), _text_key(), text_or_empty().alias("text"))
    folder = run_dir(spark, "lines")
    _lines(base).write.parquet(folder)
    lines = spark.read.parquet(folder)

    # Copies of one text are one node from here on, named by the text's hash.  Dealt out by band once,
    # for finding the bands with different lines and for taking these lines out.
    banded = lines.select(F.col("whole").alias("node"), F.explode("bands").alias("band")).repartition("band")
    # The head is the smallest after mixing with the band, so that a line meets another head in each band.
    mixed = F.col("node").bitwiseXOR(F.col("band"))
    groups = (banded.groupBy("band").agg(F.min(mixed).alias("low"), F.max(mixed).alias("high")).where("low <> high")
              .select("band", F.col("low").bitwiseXOR(F.col("band")).alias("head")))
    met = materialize(banded.join(groups, "band").distinct())
    pairs = met.where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()

    # Texts of all lines that met another one, read once from the first document that holds each.
    asked = met.select(F.col("node").alias("whole")).distinct()
    places = (lines.join(asked, "whole").groupBy("whole").agg(F.min(F.struct(*ROW, "line")).alias("p"))
              .select("whole", "p.*"))
    wanted = places.groupBy(*ROW).agg(F.collect_list(F.struct("line", "whole")).alias("want"))
    # Equal rows give the same lines again.
    texts = materialize(base.join(wanted, list(ROW))
                        .select(F.split("text", "\n").alias("lines"), F.explode("want").alias("w"))
                        .select(F.col("w.whole").alias("node"), F.element_at("lines", F.col("w.line") + 1).alias("text"))
                        .dropDuplicates(["node"]))
    checked = materialize(_similar(pairs, texts, least))
    links = checked.where("near").select("a", "b")
    part = materialize(connected_components(links))
    # What is connected to its head needs no more comparisons.  Strays are compared with all of their band
    # that lies in other components.
    node_part = met.join(part.toDF("node", "p"), "node", "left").join(part.toDF("head", "head_p"), "head", "left").select(
        "band", "node", F.coalesce("p", "node").alias("p"), F.coalesce("head_p", "head").alias("head_p"), (F.col("node") == F.col("head")).alias("is_head"))
    strays = node_part.where("p <> head_p").select("band", F.col("node").alias("a"), F.col("p").alias("pa"))
    others = node_part.where("not is_head").select("band", F.col("node").alias("b"), F.col("p").alias("pb"))
    rest = (strays.join(others, "band").where("pa <> pb")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    found = connected_components(links.union(_similar(rest, texts, least).where("near").select("a", "b")))

    named = lines.select(*ROW, "line", "whole").join(found.toDF("whole", "component"), "whole", "left").select(
        *ROW, "line", F.coalesce("component", "whole").alias("component"))
    place = F.struct("id", "line", "text_key")
    stays = named.groupBy("component").agg(F.min(place).alias("stays"), F.count(F.lit(1)).alias("n"))
    removed = (named.join(stays.where("n > 1"), "component").where(place != F.col("stays"))
               .groupBy(*ROW).agg(F.array_sort(F.collect_set("line")).alias("removed")))
    counted = materialize(base.select("doc_id", *ROW, (F.regexp_count("text", F.lit("\n")) + 1).alias("n_lines"))
                          .groupBy("doc_id", *ROW, "n_lines").agg(F.count(F.lit(1)).cast("int").alias("copies")))
    # Every line of a further copy repeats one of the first.
    filled = (lines.join(counted.where("copies > 1").select(*ROW), list(ROW))
              .groupBy(*ROW).agg(F.array_sort(F.collect_set("line")).alias("filled")))
    gone = F.when(F.col("copy") == 1, F.col("removed")).otherwise(F.col("filled"))
    return (counted.join(removed, list(ROW), "left").join(filled, list(ROW), "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id", "n_lines", F.coalesce(gone, F.array().cast("array<int>")).alias("removed"), "text_key", "copy"))


def without_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` with the lines that :func:`repeated_lines` lists taken out of ``text``."""
    found = removed.select(F.struct(_id(), "text_key").alias("_row"), F.col("copy").alias("_nth"), F.col("removed").alias("_gone"))
    rows = number_equal_rows(docs.withColumn("_row", F.struct(_id(), _text_key())))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col("_gone"), i))
    return rows.join(found, ["_row", "_nth"]).withColumn("text", F.array_join(kept, "\n")).select(docs.columns)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate lines of all documents."""
    return repeated_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "n_lines", "removed")
