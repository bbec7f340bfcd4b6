"""Dense, deterministic row numbers (surrogate keys and ordered ranks) at scale.

A global ``row_number()`` over an unpartitioned window would pull every row
into one task.  Instead rows are spread over ``buckets`` by an expression,
numbered inside each bucket with a partitioned window, and shifted by the
number of rows in all earlier buckets.  The per-bucket counts are a table of
at most ``buckets`` rows per group, so broadcasting it is safe by
construction.

Numbers depend only on the rows (bucket expression and order columns are
functions of the data), so a recomputed partition after an executor loss
gets the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One constant, so that numbers depend on the rows alone and not on how they are stored.
DEFAULT_BUCKETS = 1 << 16


def hash_bucket(columns: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket by a hash of the given columns: spreads rows evenly even when a key value is hot."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


def number_rows(df: DataFrame, out_col: str, bucket: Column, order_cols: Sequence[Column | str],
                group_cols: Sequence[str] = (), max_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out_col`` numbering rows 1..n within each ``group_cols`` group.

    Rows are ordered by ``bucket`` then ``order_cols``; ``bucket`` must take at
    most ``max_buckets`` distinct values per group (it bounds the offsets table
    that is broadcast).  When the bucket is monotone in the order (a range
    bucket) the numbers are the exact ranks in ``order_cols`` order.
    """
    groups = list(group_cols)
    b = "_nr_bucket"
    with_b = df.withColumn(b, bucket)
    counts = with_b.groupBy(*groups, b).agg(F.count(F.lit(1)).alias("_nr_n"))
    prior = Window.partitionBy(*groups).orderBy(b).rowsBetween(Window.unboundedPreceding, -1) if groups \
        else Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, b, F.coalesce(F.sum("_nr_n").over(prior), F.lit(0)).alias("_nr_offset"))
    if not groups:
        # Every row has an offset.  With a left join on keys known to be unique, Spark leaves out the count, and
        # with it a second pass over ``df``, where the number is not used.
        offsets = offsets.groupBy(b).agg(F.max("_nr_offset").alias("_nr_offset"))
    # Proven bound: one row per (group, bucket), at most max_buckets per group.
    inside = Window.partitionBy(*groups, b).orderBy(*order_cols)
    numbered = with_b.withColumn("_nr_rn", F.row_number().over(inside))
    joined = numbered.join(offsets, [*groups, b], "inner") if groups else numbered.join(F.broadcast(offsets), b, "left")
    return joined.withColumn(out_col, (F.col("_nr_offset") + F.col("_nr_rn")).cast("long")).drop(
        b, "_nr_rn", "_nr_offset")
