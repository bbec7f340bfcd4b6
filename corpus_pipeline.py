"""Prepare a training corpus: filter, deduplicate, mix and encode documents.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept.  :func:`run` writes each stage's result as a Parquet table in
the shared work folder and reads it again, so a lost executor costs one stage's
work at most.  Rows without an id, or that share one, are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import exact_dedup, mixing, pieces, quality_rules, simhash
from tarmac.llm.batches import number_equal_rows, read_table, row_key
from tarmac.llm.word_cache import tokenizer_file
from tarmac.sources.workdir import run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept; the rules are learned from the label table."""
    model = quality_rules.fit_rules(docs.select("doc_id", "text"), read_table(spark, tables_dir, "labels"))
    return quality_rules.keep_accepted(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    rows = docs.withColumn("_row", row_key(*docs.columns))
    kept = exact_dedup.exact_duplicates(rows, carry=("_row",)).where("kept").select("_row")
    return _one_of_each(rows, kept).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each SimHash group; rows without an id come last."""
    rows = docs.withColumn("_row", row_key(*docs.columns))
    # Grouped by row, as texts that share an id need not be alike.
    groups = simhash.simhash_groups(rows.select(F.col("_row.a").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("a"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = (groups.join(rows.select("doc_id", "_row", "_row.a"), "a").groupBy("component_id").agg(first.alias("_row"))
            .select("_row"))
    return _one_of_each(rows, kept).select(docs.columns)


def _one_of_each(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """One row for each ``_row`` in ``kept``, also where equal rows repeat."""
    return number_equal_rows(rows).where("_nth = 1").join(kept, "_row", "left_semi")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's word budget allows; a repeated document is a repeated row."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each row."""
    return pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
