"""Exact top-k search by inner product with a Voronoi join.

A bounded sample gives pivots; every vector belongs to its nearest pivot's
cell.  Per cell only a summary is needed to bound all scores in it: for a cell
with pivot ``p`` and radius ``r``, no vector scores above ``q.p + |q| r``.  A
query knows a floor for its k-th best score from the sample, so it visits only
cells whose bound reaches that floor.  Large cells are cut into slices, and
large query sets into blocks, so no task holds more than a bounded part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.batches import read_table
from tarmac.sources.workdir import materialize

#: Vectors of the sample (it is sent to every task), cells, and vectors and queries that meet in one task.
SAMPLE, CELLS, SLICE, BLOCK = 2048, 32, 20_000, 4_096


def whole_numbers(vector: str = "embedding", scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; NULL if the vector or a component is NULL or not finite."""
    double = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(double, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(double, lambda x: F.floor(x * scale).cast("long")))


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating-point matrix multiplication is used while it is exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    if most < 2.0 ** 53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def top_scores(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` best other vectors of every vector for which ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``v``, an array of longs.  Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller id, and fewer
    than ``k`` rows come back if there are no more.  Rows with a NULL id or
    vector take no part; vectors of different lengths are never compared.
    Rows that share an id are candidates one by one, but never for that id.
    """
    usable = vectors.where("vec_id is not null and v is not null").select("vec_id", "v", F.size("v").alias("dim"))
    # One search per length; in a sound table there is one.
    found = [_search(usable.where(F.col("dim") == r["dim"]), queries, k)
             for r in usable.select("dim").distinct().orderBy("dim").collect()]
    if not found:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                             F.lit(0).cast("long").alias("score")).limit(0)
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """Up to ``k`` candidates per query and task, for vectors of one length."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "v").collect()
    sample_ids = np.array([r["vec_id"] for r in sample], np.int64)
    sample_vectors = np.array([r["v"] for r in sample], np.int64)
    pivots = np.unique(sample_vectors, axis=0)
    pivots = pivots[np.random.default_rng(0).permutation(len(pivots))[:CELLS]].astype(float)
    norms = (pivots ** 2).sum(1)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            v = np.stack(frame["v"].to_numpy()).astype(float)
            distance = (v ** 2).sum(1)[:, None] - 2 * (v @ pivots.T) + norms
            cell = distance.argmin(1)
            far = np.sqrt(np.maximum(distance[np.arange(len(v)), cell], 0)) + 1e-3
            yield frame[["vec_id", "v"]].assign(cell=cell.astype(np.int32), far=far)

    placed = materialize(vectors.mapInPandas(assign, "vec_id long, v array<long>, cell int, far double"))
    summary = placed.groupBy("cell").agg(F.max("far").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    cells = np.array([r["cell"] for r in summary])
    radius = np.array([r["radius"] for r in summary])
    slices = {r["cell"]: -(-r["n"] // SLICE) for r in summary}

    asked = placed.where(queries)
    blocks = max(1, -(-asked.count() // BLOCK))

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, q = frame["vec_id"].to_numpy(), np.stack(frame["v"].to_numpy())
            scores = _products(q, sample_vectors).astype(float)
            scores[ids[:, None] == sample_ids] = -np.inf
            floor = np.partition(scores, -k, 1)[:, -k] if scores.shape[1] >= k else np.full(len(q), -np.inf)
            reach = q @ pivots[cells].T + np.sqrt((q.astype(float) ** 2).sum(1))[:, None] * radius + 1e-3
            yield frame[["vec_id", "v"]].assign(
                cell=[cells[row].astype(np.int32) for row in reach * (1 + 1e-9 * np.sign(reach)) >= floor[:, None]])

    visits = materialize(asked.select("vec_id", "v").mapInPandas(visit, "vec_id long, v array<long>, cell array<int>")
                         .select("vec_id", "v", F.explode("cell").alias("cell"),
                                 F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")))
    n_slices = F.create_map(*[F.lit(int(x)) for pair in slices.items() for x in pair])
    sent = visits.withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices[F.col("cell")] - 1)))
    # A vector goes to the query blocks that visit its cell: one block for up to 4,096 queries.
    wanted = visits.select("cell", "block").distinct().toDF("cell", "asking")
    offered = placed.join(wanted, "cell").select(
        "vec_id", "v", "cell", F.col("asking").alias("block"), F.pmod(F.xxhash64("vec_id", "v"), n_slices[F.col("cell")]).cast("int").alias("slice"))

    def best(asking: pd.DataFrame, offering: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(offering):
            ids, v = offering["vec_id"].to_numpy(), np.stack(offering["v"].to_numpy())
            order = np.argsort(ids, kind="stable")
            ids, v = ids[order], v[order]
            query_ids, q = asking["vec_id"].to_numpy(), np.stack(asking["v"].to_numpy())
            for lo in range(0, len(q), 256):
                for query, row in zip(query_ids[lo:lo + 256], _products(q[lo:lo + 256], v)):
                    others = np.flatnonzero(ids != query)
                    score = row[others]
                    if others.size > k:
                        top = score >= np.partition(score, -k)[-k]
                        others, score = others[top], score[top]
                    first = np.argsort(-score, kind="stable")[:k]
                    out += [(query, ids[others[i]], score[i]) for i in first]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    unit = ["cell", "slice", "block"]
    return sent.groupBy(*unit).cogroup(offered.groupBy(*unit)).applyInPandas(
        best, T.StructType([T.StructField(c, T.LongType()) for c in ("query_id", "vec_id", "score")]))


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """Best matches among all embeddings for those whose id is divisible by ``every``."""
    table = read_table(spark, tables_dir, "embeddings")
    return top_scores(table.select("vec_id", whole_numbers().alias("v")), F.col("vec_id") % every == 0, k)
