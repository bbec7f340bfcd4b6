"""Arrow batch helpers shared by the operators that run Python inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: ASCII white space; words are the maximal runs of anything else.
SPACES = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` through Spark, so any file system Spark knows works."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def row_key(*names: str) -> Column:
    """128-bit hash of the named columns, for finding a row again whose id is NULL or shared."""
    parts = [*names, *(F.isnull(name) for name in names)]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def number_equal_rows(rows: DataFrame) -> DataFrame:
    """Add ``_nth``, which counts the rows of each ``_row`` from 1."""
    return rows.withColumn("_nth", F.row_number().over(Window.partitionBy("_row").orderBy("_row")))


def rows_by_size(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose ``column`` holds about ``max_bytes``; one long value stays whole."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    start = used = 0
    for i, size in enumerate(sizes):
        if used and used + size > max_bytes:
            yield batch.slice(start, i - start)
            start, used = i, 0
        used += int(size)
    if start < batch.num_rows:
        yield batch.slice(start)
