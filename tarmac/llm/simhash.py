"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

A fingerprint holds one bit per majority vote of the hashes of all word
shingles, so texts that share most shingles differ in few bits.  All pairs of
fingerprints within a number of bits are found by walking a binary trie
against itself: node pairs go down together, every differing bit uses up
budget, and a pair beyond the budget is dropped with all below it.

To spread the walk, the 64 bits are cut into blocks.  Two fingerprints within
``max_bits`` agree in at least ``blocks - max_bits`` blocks, so for every
choice of that many blocks the fingerprints are dealt out by those bits, which
form the error-free top of a trie of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.batches import read_table, text_or_empty
from tarmac.llm.components import connected_components, local_roots
from tarmac.sources.workdir import materialize

SEED = 42
#: Hashes voted on at once, node pairs expanded at once and links held at once; they bound memory only.
VOTES, PAIRS, LINKS = 1 << 16, 1 << 19, 1 << 21


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: XXH64 of lower-cased word shingles, a bit is set by more than half of them."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + size + 1))
    k = min(shingle_words, len(words))
    starts = [0, *(end + 1 for end in ends[:len(ends) - k])]
    hash_of = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for lo in range(0, len(starts), VOTES):
        hashes = np.array([hash_of(joined[a:b], SEED) for a, b in zip(starts[lo:lo + VOTES], ends[k - 1 + lo:])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fp`` for every row; ``fp`` is the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_buffer().to_pybytes(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(values, np.uint64).view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(run, "doc_id long, fp long")


def _block_layouts(max_bits: int, blocks: int) -> list[tuple[list[tuple[int, int]], int]]:
    """For each choice of error-free blocks: all blocks as (lowest bit, width), chosen ones first, and the chosen width."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [(lo, hi - lo) for lo, hi in zip(edges, edges[1:])]
    out = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        order = [parts[i] for i in chosen] + [parts[i] for i in range(blocks) if i not in chosen]
        out.append((order, sum(parts[i][1] for i in chosen)))
    return out


def trie_pairs(codes: np.ndarray, top: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted, distinct ``codes`` that agree in their ``top`` bits and differ in at most ``budget``.

    A trie node is a range of the sorted codes.  Pairs of nodes are expanded
    in bounded portions, deepest first.
    """
    heads = codes >> np.uint64(64 - top)
    cuts = np.flatnonzero(np.concatenate([[True], heads[1:] != heads[:-1], [True]]))
    lo, hi = cuts[:-1], cuts[1:]
    many = hi - lo > 1
    # Columns: first node's range, second node's range, bits that differ so far.
    stack = [(top, np.stack([lo, hi, lo, hi, np.zeros_like(lo)])[:, many])]
    ones_before: dict[int, np.ndarray] = {}
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, a_end, b, b_end, used = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(codes[x] ^ codes[y]) <= budget
            yield x[near], y[near]
            a, a_end, b, b_end, used = pairs[:, ~single]
        if not a.size:
            continue
        if depth not in ones_before:
            bit = (codes >> np.uint64(63 - depth)) & np.uint64(1)
            ones_before[depth] = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        ones = ones_before[depth]
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = a == b
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, used]), np.stack([a_mid, a_end, b_mid, b_end, used]),
            np.stack([a, a_mid, b_mid, b_end, used + 1]),
            np.stack([a_mid, a_end, b, b_mid, used + 1])[:, ~same]], axis=1)
        filled = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)
        lone = (below[0] == below[2]) & (below[1] - below[0] == 1)
        stack.append((depth + 1, below[:, filled & ~lone]))


def _trie_forest(codes: np.ndarray, nodes: np.ndarray, top: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what :func:`trie_pairs` connects, at most one per code."""
    order = np.argsort(codes)
    codes, nodes = codes[order], nodes[order]
    left = right = np.zeros(0, np.int64)
    for x, y in trie_pairs(codes, top, budget):
        left, right = np.concatenate([left, x]), np.concatenate([right, y])
        if left.size > LINKS:
            root = local_roots(codes.size, left, right)
            left = np.flatnonzero(root != np.arange(codes.size))
            right = root[left]
    root = local_roots(codes.size, left, right)
    moved = np.flatnonzero(root != np.arange(codes.size))
    return nodes[moved], nodes[root[moved]]


def near_links(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Links ``a, b`` between the ``node`` values of distinct ``fp`` that connect all pairs within ``max_bits``."""
    layouts = _block_layouts(max_bits, blocks)

    def code(order: list[tuple[int, int]]):
        out, at = F.lit(0).cast("long"), 64
        for low, width in order:
            at -= width
            part = F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << width) - 1))
            out = out.bitwiseOR(F.shiftleft(part, at))
        return out

    tries = F.array(*[F.struct(F.lit(i).alias("trie"), code(order).alias("code"),
                               F.shiftrightunsigned(code(order), 64 - top).alias("head"))
                      for i, (order, top) in enumerate(layouts)])
    dealt = (prints.select("node", F.explode(tries).alias("t")).select("node", "t.*")
             .repartition("trie", "head").sortWithinPartitions("trie", "head"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in _with_end(batches):
            if batch is not None:
                rows = [batch.column(c).to_numpy() for c in ("trie", "head", "code", "node")]
                kept = rows if kept is None else [np.concatenate(p) for p in zip(kept, rows)]
                if kept[0].size < 1 << 18:
                    continue
                # The last group may go on in the next batch.
                last = np.flatnonzero((kept[0] != kept[0][-1]) | (kept[1] != kept[1][-1]))
                cut = int(last[-1]) + 1 if last.size else 0
            else:
                cut = 0 if kept is None else kept[0].size
            if not cut:
                continue
            trie, _, codes, node = (c[:cut] for c in kept)
            kept = [c[cut:] for c in kept]
            for i in np.unique(trie):
                own = trie == i
                a, b = _trie_forest(codes[own].view(np.uint64), node[own], layouts[i][1], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return dealt.mapInArrow(join, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, blocks: int = 6) -> DataFrame:
    """Group documents whose fingerprints are linked: ``doc_id, fingerprint, component_id``.

    Two documents are linked when their fingerprints differ in at most
    ``max_bits`` of 64 bits; a component is everything reachable over links and
    is named by its smallest id.  Texts without words, NULL included, have
    fingerprint zero and link like any other.  A NULL id takes part, but names
    a component only if no document in it has an id.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    # Equal fingerprints are one node; the smallest id stands for them.
    nodes = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("node")))
    found = connected_components(near_links(nodes.where("node is not null"), max_bits, blocks))
    named = nodes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash groups of all documents."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
