"""Data-quality checks as Spark jobs.

Each check returns rows ``(table_name, column_name, violations)`` (or a
variant of that shape) computed with one aggregate pass per table; nothing is
collected to the driver except by the caller that decides to act on it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import nan_to_null, null_if_token

CODE_PATTERN = r"^[A-Z]{3}$"


def _unpivot_counts(row: DataFrame, table: str, named: Mapping[str, Column], value: str = "violations") -> DataFrame:
    """One aggregate row -> one (table_name, column_name, value) row per named aggregate."""
    agg = row.agg(*[v.alias(f"_q{i}") for i, v in enumerate(named.values())])
    cells = [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                      F.col(f"_q{i}").cast("long").alias(value)) for i, name in enumerate(named)]
    return agg.select(F.inline(F.array(*cells)))


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(df: DataFrame, table: str, missing: Mapping[str, Column]) -> DataFrame:
    """Rows per column whose value is missing under the given predicate."""
    return _unpivot_counts(df, table, {c: F.count_if(pred) for c, pred in missing.items()})


def code_format_violations(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Rows whose code is NULL or not exactly three ASCII capitals."""
    return _unpivot_counts(df, table, {
        c: F.count_if(F.col(c).isNull() | ~F.col(c).rlike(CODE_PATTERN)) for c in columns})


def negative_counts(df: DataFrame, table: str, values: Mapping[str, Column]) -> DataFrame:
    """Rows per column whose numeric value is below zero."""
    return _unpivot_counts(df, table, {c: F.count_if(v < 0) for c, v in values.items()})


def all_null_columns(df: DataFrame, table: str, protected: Iterable[str] = ()) -> DataFrame:
    """(table_name, column_name) for every unprotected column with no value (NaN counts as missing).

    An empty table yields no rows.  One aggregate pass counts present values
    of every column.
    """
    protected = set(protected)
    cols = [f for f in df.schema.fields if f.name not in protected]
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string")

    def present(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return F.count_if(c.isNotNull() & ~F.isnan(c))
        return F.count(c)

    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[present(f).alias(f"_p{i}") for i, f in enumerate(cols)])
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_p{i}").alias("_present"))
             for i, f in enumerate(cols)]
    long = agg.select("_rows", F.inline(F.array(*cells)))
    return long.where((F.col("_rows") > 0) & (F.col("_present") == 0)).select(
        F.lit(table).alias("table_name"), "column_name")


def length_violations(df: DataFrame, table: str, limits: Mapping[str, int]) -> DataFrame:
    """Non-null text values longer (in characters) than their declared limit."""
    return _unpivot_counts(df, table, {c: F.count_if(F.char_length(c) > n) for c, n in limits.items()})


def magnitude_violations(df: DataFrame, table: str, limits: Mapping[str, float]) -> DataFrame:
    """Non-null (already rounded) numbers whose absolute value is not below their limit."""
    return _unpivot_counts(df, table, {c: F.count_if(F.abs(F.col(c)) >= F.lit(n)) for c, n in limits.items()})


def duplicate_keys(df: DataFrame, table: str, keys: Iterable[str]) -> DataFrame:
    """(table_name, key_columns, violations): distinct key values found on more than one row."""
    keys = list(keys)
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return dup.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "violations")


def orphan_references(child: DataFrame, child_name: str, child_col: str, parent: DataFrame,
                      parent_name: str, parent_col: str) -> DataFrame:
    """(child, parent, violations): non-null child values with no equal parent value (exact match)."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    # Counted per value first, so that the join meets each value once however many rows hold it.
    values = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("_child_key")).count()
    orphans = values.join(keys, F.col("_child_key") == F.col("_parent_key"), "left_anti")
    return orphans.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(f"{child_name}.{child_col}").alias("child"), F.lit(f"{parent_name}.{parent_col}").alias("parent"),
        "violations")


def presence_table(spark: SparkSession, rows: Iterable[tuple[str, str, bool]]) -> DataFrame:
    """(table_name, column_name, present) from schema inspection results."""
    return spark.createDataFrame(list(rows), "table_name string, column_name string, present boolean")


def _comparable(df: DataFrame, name: str) -> Column:
    """A column's value as text that is equal for equal values; NULL where it is missing."""
    dtype, c = df.schema[name].dataType, F.col(name)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return (nan_to_null(c) + 0.0).cast("string")  # -0.0 equals 0.0
    return null_if_token(c.cast("string"))


def column_contents(df: DataFrame, table: str) -> DataFrame:
    """Per column: ``num_rows``, ``num_filled`` and ``num_distinct`` of its values that are not missing.

    Missing are NULL, NaN, empty text and null markers.  Rows are counted per
    column and value first, so a frequent value is one small row per task.
    """
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _comparable(df, c).alias("value")) for c in df.columns])))
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # An empty table still has its columns.
    names = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column_name"),
        F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    return counts.union(names).groupBy(F.lit(table).alias("table_name"), "column_name").agg(
        F.sum("n").alias("num_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("num_filled"),
        F.count("value").alias("num_distinct"))


REPORT_KEYS = ("FlightDate", "Tail_Number", "Dep_Airport", "DepTime")


def repeated_reports(flights: DataFrame) -> DataFrame:
    """Departures that are reported more than once, with the names of the columns in which their reports differ.

    ``flights`` are cleaned flights without exact repeats.  An aircraft leaves
    an airport at most once in a minute, so rows with equal
    :data:`REPORT_KEYS` are reports of one departure; rows without a tail
    number or time can't be told apart and are left out.  NULL differs from
    every value.
    """
    others = sorted(set(flights.columns) - set(REPORT_KEYS))
    n = F.count(F.lit(1))
    differs = [((F.count(c) > 0) & (F.count(c) < n)) | F.coalesce(F.min(c) != F.max(c), F.lit(False)) for c in others]
    reports = flights.na.drop(subset=list(REPORT_KEYS)).groupBy(*REPORT_KEYS).agg(
        n.alias("num_reports"), F.array_compact(F.array(*[F.when(d, F.lit(c)) for c, d in zip(others, differs)])).alias("differing"))
    return reports.where("num_reports > 1")
