"""Exact deduplication by content-defined chunk recipes.

White space is removed and each text is cut into chunks where its own content
says so, so equal passages give equal chunks wherever they stand.  Chunks get
short identifiers, verified against a wide digest.  A document is then the
ordered list of its chunk identifiers, and two documents are equal when their
lists are.  Long texts are read once, where they lie; only digests travel.
A document with a chunk that occurs nowhere else equals no other and needs no
comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.batches import SPACES, read_table, text_or_empty
from tarmac.sources.workdir import materialize

#: A chunk ends after the first of these letter pairs beyond 1,024 characters, at 8,192 at the latest.
CHUNKS = r"(?s).{1022,8190}?[bdgkmpvw][aeiou]|.{1,8192}"


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Group documents that are equal but for white space.

    Returns one row per document: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  Of equal documents the one with the most characters stays,
    then the one with the smallest id.  NULL texts count as empty, and all
    empty texts are equal.  A NULL id sorts last; rows that share an id are
    separate documents, and if such rows tie for the place one of them stays.
    The columns in ``carry`` are returned as well, to find such rows again.
    """
    # Numbered before the texts are cut: numbers given beside the cut would count chunks, not documents.
    bare = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("doc_id"), F.length(text_or_empty(text)).alias("n_points"),
        F.regexp_replace(text_or_empty(text), f"[{SPACES}]+", "").alias("bare"), *carry)
    cut = bare.select(
        "row", "doc_id", "n_points", F.sha2("bare", 256).alias("text_sha256"), *carry,
        F.posexplode_outer(F.regexp_extract_all("bare", F.lit(CHUNKS), F.lit(0))).alias("pos", "chunk"))
    chunk = F.coalesce("chunk", F.lit(""))
    # Written once: the row numbers above must not change between the reads below.
    chunks = materialize(cut.select(
        "row", F.coalesce("pos", F.lit(0)).alias("pos"), F.xxhash64(chunk).alias("short"),
        F.unhex(F.sha2(chunk, 256)).alias("digest"),
        F.when(F.coalesce("pos", F.lit(0)) == 0, F.struct("doc_id", "n_points", "text_sha256", *carry)).alias("doc")))

    # A short identifier is good if a single digest stands behind it; otherwise the digest itself identifies.
    named = chunks.groupBy("short").agg(
        F.count(F.lit(1)).alias("uses"), (F.min("digest") == F.max("digest")).alias("verified"))
    shared = chunks.join(named.where("uses > 1"), "short").select(
        "row", "pos", F.when(F.col("verified"), F.to_binary(F.hex("short"), F.lit("hex"))).otherwise(F.col("digest")).alias("id"))
    documents = chunks.where("pos = 0").select("row", "doc.*")
    lengths = chunks.groupBy("row").agg(F.count(F.lit(1)).alias("n_chunks"))
    recipes = (shared.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("recipe"))
               .join(lengths, "row").where(F.size("recipe") == F.col("n_chunks")).join(documents, "row")
               .select("row", "doc_id", "n_points", F.col("recipe.id").alias("recipe")))
    first = F.min(F.struct(-F.col("n_points"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row")))
    groups = recipes.groupBy("recipe").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    decided = recipes.join(groups, "recipe").select(
        "row", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("first.row") == F.col("row")).alias("kept"))
    alone = F.col("group_size").isNull()
    return documents.join(decided, "row", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("kept", F.lit(True)).alias("kept"), "text_sha256", *carry)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
