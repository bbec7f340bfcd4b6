"""Packing of documents into as few training sequences of equal size as possible.

Only the number of pieces of each length matters for the plan, and lengths are
bounded by the sequence size.  The plan is therefore made from one small
histogram, whatever the size of the corpus, in four steps:

1. Linear grouping: long pieces, sorted by length, fall into groups of equal
   cardinality, and each counts as long as the longest of its group.
2. For these few sizes, column generation finds the best mix of configurations
   (which sizes share a sequence, and how often).
3. Real pieces take the places of their group, all but the last place of each
   configuration, which is left for the piece that really fits best.
4. These, the short pieces and what the configurations left over go where they
   leave the smallest gap, longest first.

The plan says where the n-th piece of each length goes.  Pieces are numbered
within their length by the task that wrote them, so applying the plan moves no
token ids.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.batches import read_table, rows_by_size, text_or_empty
from tarmac.llm.byte_pairs import BytePairs
from tarmac.llm.word_cache import tokenizer_file
from tarmac.sources.workdir import run_dir

#: Tokens in a sequence.
CAPACITY = 1024
#: Pieces longer than this part of a sequence are grouped, and shorter ones fill the gaps; the better of the plans counts.
LONG = (1 / 3, 1 / 4)
GROUPS = 64
PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, nth long"


def _best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size so that the sum of ``values`` is largest within ``capacity``."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    order = np.argsort(sizes)
    by_size, worth = sizes[order], values[order]
    for room in range(int(by_size[0]), capacity + 1):
        fitting = np.searchsorted(by_size, room, "right")
        gain = worth[:fitting] + best[room - by_size[:fitting]]
        top = int(np.argmax(gain))
        best[room], choice[room] = (gain[top], order[top]) if gain[top] > best[room - 1] else (best[room - 1], -1)
    pattern, room = np.zeros(sizes.size), capacity
    while room >= by_size[0]:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return pattern


def best_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations, and how many sequences follow each, that hold almost all pieces of few sizes.

    Simplex method with generated columns; fractions are rounded down, so at
    most one sequence for each size is left open.
    """
    k = sizes.size
    columns = np.diag(capacity // sizes).astype(float)
    inverse, cost, amount = np.diag(1 / np.diag(columns)), np.ones(k), demand / np.diag(columns)
    for _ in range(50 * k):
        values = cost @ inverse
        if values.min() < -1e-9:  # more places than pieces of this size are worth having
            column, price = -np.eye(k)[np.argmin(values)], 0.0
        else:
            column, price = _best_pattern(values, sizes, capacity), 1.0
            if values @ column < 1 + 1e-7:
                break
        change = inverse @ column
        steps = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(steps))
        step = steps[out]
        amount = np.maximum(amount - step * change, 0)
        amount[out] = step
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
        columns[:, out], cost[out] = column, price
    return [(columns[:, i].astype(int), int(amount[i] + 1e-6)) for i in range(k) if cost[i] and amount[i] >= 1 - 1e-6]


class _Plan:
    """Where pieces go, noted for whole runs of pieces and sequences that are alike."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.capacity, self.left, self.used = capacity, counts.astype(np.int64).copy(), np.zeros(counts.size, np.int64)
        self.sequences, self.places = 0, []
        self.gaps: list[int] = []
        self.open: dict[int, list[tuple[int, int]]] = {}

    def new(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def put(self, length: int, first: int, n: int, gap: int) -> None:
        """The next ``n`` pieces of this length go to ``n`` sequences from ``first`` on, which have this gap."""
        self.places.append((length, int(self.used[length]), first, self.capacity - gap))
        self.used[length] += n
        self.left[length] -= n

    def keep_open(self, gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in self.open:
                insort(self.gaps, gap)
            self.open.setdefault(gap, []).append((first, n))

    def follow(self, pattern: np.ndarray, times: int, groups: list[list[int]]) -> None:
        """Begin ``times`` sequences by a configuration of groups; its last place stays open for a best fit."""
        alike = [(self.new(times), times, self.capacity)]
        for group in np.repeat(np.arange(pattern.size), pattern)[:max(1, int(pattern.sum()) - 1)]:
            after = []
            for first, n, gap in alike:
                for length in groups[group]:
                    take = min(n, int(self.left[length]))
                    if take:
                        self.put(length, first, take, gap)
                        after.append((first, take, gap - length))
                        first, n = first + take, n - take
                if n:
                    after.append((first, n, gap))
            alike = after
        for first, n, gap in alike:
            self.keep_open(gap, first, n)

    def best_fit(self, length: int) -> None:
        """Put all pieces of this length where they leave the smallest gap."""
        while self.left[length]:
            at = bisect_left(self.gaps, length)
            if at == len(self.gaps):
                n = -(-int(self.left[length]) // (self.capacity // length))
                self.keep_open(self.capacity, self.new(n), n)
                continue
            gap = self.gaps[at]
            first, n = self.open[gap].pop()
            if not self.open[gap]:
                del self.open[gap]
                self.gaps.pop(at)
            take = min(n, int(self.left[length]))
            self.put(length, first, take, gap)
            self.keep_open(gap, first + take, n - take)
            self.keep_open(gap - length, first, take)


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Plan sequences for ``counts[length]`` pieces of each length up to ``capacity``.

    Returns rows ``length, from, sequence, offset``, sorted: the pieces of this
    length from the ``from``-th on, up to the next row's, go to one sequence
    each from ``sequence`` on, behind ``offset`` tokens.
    """
    plan = min((_plan(counts, capacity, part) for part in LONG), key=lambda plan: plan.sequences)
    return np.array(sorted(plan.places), np.int64).reshape(-1, 4)


def _plan(counts: np.ndarray, capacity: int, part: float) -> _Plan:
    plan = _Plan(counts, capacity)
    lengths = np.flatnonzero(counts)[::-1]
    long = lengths[lengths > capacity * part]
    if long.size:
        before = np.cumsum(counts[long]) - counts[long]
        group = before * GROUPS // counts[long].sum()
        groups = [long[group == g].tolist() for g in np.unique(group)]
        sizes = np.array([g[0] for g in groups])
        demand = np.array([counts[g].sum() for g in groups], float)
        for pattern, times in best_configurations(sizes, demand, capacity):
            plan.follow(pattern, times, groups)
    for length in lengths.tolist():
        plan.best_fit(length)
    return plan


def encode_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Encode documents, close each with ``end_id`` and cut those longer than ``capacity``; stored once.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of its
    document before it), ``length``, ``ids`` (little-endian, 32 bits each), and
    its place ``nth`` among the pieces of this length in ``part``.  Only a
    document's first piece may be shorter than ``capacity``.  NULL and empty
    texts have the end id alone; rows that share an id, or have none, are
    documents of their own; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part, seen = BytePairs.shared(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in (part for big in batches for part in rows_by_size(big, "text")):
            ids, ends = model.encode(batch.column("text"), end_id)
            total = np.diff(ends)
            n = -(-total // capacity)
            doc, rest = np.repeat(np.arange(n.size), n), total - (n - 1) * capacity
            piece = np.arange(doc.size) - np.repeat(np.cumsum(n) - n, n)
            start = np.where(piece, rest[doc] + (piece - 1) * capacity, 0)
            length = np.where(piece, capacity, rest[doc])
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            nth = np.empty(doc.size, np.int64)
            nth[order] = np.arange(doc.size) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(length, minlength=capacity + 1)
            places = np.append((ends[doc] + start) * 4, ids.size * 4).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(length, pa.int32()), pa.BinaryArray.from_buffers(pa.binary(), doc.size, [None, pa.py_buffer(places), pa.py_buffer(ids)]),
                 pa.array(np.full(doc.size, part), pa.int32()), pa.array(nth)],
                names=["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    folder = run_dir(docs.sparkSession, "pieces")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    rows.mapInArrow(encode, PIECES).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _place(plan: np.ndarray) -> Column:
    """Look up a piece's sequence and offset by its length and its number within this length."""
    shift = 1 << 48
    keys = plan[:, 0] * shift + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = plan[np.searchsorted(keys, length.to_numpy(np.int64) * shift + number.to_numpy(np.int64), "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + number.to_numpy() - row[:, 1], "offset": row[:, 3]})

    return place("length", "_number")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces numbered as :func:`encode_pieces` does; other columns stay."""
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        histogram[length] = n
    # One row per part and length, so a window over a length is short.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    placed = pieces.join(offsets, ["part", "length"]).withColumn("_number", F.col("_before") + F.col("nth"))
    return placed.withColumn("_place", _place(plan_sequences(histogram, capacity))).select(
        *(c for c in pieces.columns if c not in ("part", "nth")), "_place.sequence_id", "_place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and all its ``ids``, in order."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    return packed.groupBy("sequence_id").agg(F.reduce(parts, F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; each piece's place, length and checksum."""
    pieces = encode_pieces(read_table(spark, tables_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")
