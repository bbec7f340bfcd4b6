"""Mixing sources to target weights.

Each source gets a word budget.  Its documents are put in a random but
repeatable order by a hash of their id, and the budget is spent along that
order: whole epochs first, then documents until the rest of the budget is
used up.  Where a document lies in the order follows from distributed prefix
sums: word counts per hash range, summed over the ranges before it, plus a
running sum inside its own range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.batches import SPACES, number_equal_rows, read_table, row_key, text_or_empty
from tarmac.sources.workdir import materialize

#: Hash ranges per source.  Hashes spread evenly, so a source of any size is cut into small equal parts.
RANGES = 1 << 14
WEIGHTS = (3, 1, 2)
#: Rows equal in these are interchangeable.
ROW = ("doc_id", "source", "text")


def word_count(text: str = "text") -> Column:
    """Number of words; NULL counts as empty."""
    return F.regexp_count(text_or_empty(text), F.lit(f"[^{SPACES}]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Word budget per source from its ``size``: ``source, source_size, target``.

    Sources in code-point order, NULL last, take the ``weights`` in turn and
    split ``share`` times all words by them.  No source gets more than ``most``
    times its own size; what it cannot take goes to the others by weight.
    Sorted by the level at which each source is full, the full ones come
    first, so one running sum finds the final level.
    """
    # One row per source: these windows see the list of sources, never documents.
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    per = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
           .withColumn("w", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
           .withColumn("cap", F.col("source_size") * F.lit(most)))
    everything = Window.partitionBy(F.lit(0))
    filling = everything.orderBy(F.col("cap") / F.col("w"), F.col("source").isNull(), "source")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    leveled = per.withColumn("level", rest / F.sum("w").over(onward)).withColumn(
        "full", F.col("cap") <= F.col("level") * F.col("w"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("w"), "level"))).over(everything)["level"]
    return leveled.select("source", "source_size",
                          F.when(F.col("full"), F.col("cap")).otherwise(level * F.col("w")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How many words the mix takes of each document: ``doc_id, size, source_size, target, taken, _row``.

    ``taken`` counts repeats: with a budget of 1.4 epochs every document is
    taken once and some twice.  Each source's sum is its target, rounded to a
    whole word; the document at the cut is taken in part.  Empty documents
    take nothing.  Rows that share an id, or have none, are counted separately
    and keep stable places, as equal rows are interchangeable; ``_row`` tells
    them apart.
    """
    # Rows without an id are placed by their content, else they would all lie together.
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("_row", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    sized = materialize(docs.select("doc_id", "source", word_count().alias("size"), row_key(*ROW).alias("_row"))
                        .withColumn("key", key).withColumn("range", F.pmod("key", F.lit(RANGES)).cast("int")))
    targets = source_targets(sized, weights, share, most)
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    placed = before.join(targets, before["source"].eqNullSafe(targets["source"])).select(
        before["source"].alias("s"), F.col("range").alias("r"), "before", "source_size", "target")
    inside = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", "_row")
              .rowsBetween(Window.unboundedPreceding, -1))
    running = sized.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("before") - F.col("ahead")
    return (running.join(placed, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
            .select("doc_id", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest)))
                    .cast("long").alias("taken"), "_row"))


def repeat_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, always whole.

    The one document per source that the mix takes in part is rounded to whole
    copies.  A document without words carries no tokens and is left out.
    """
    copies = number_equal_rows(mixed.where("size > 0").select(
        "_row", F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies")))
    names = docs.columns
    return (number_equal_rows(docs.withColumn("_row", row_key(*ROW))).join(copies.where("_copies > 0"), ["_row", "_nth"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*names))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the production mix takes of every document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("_row")
