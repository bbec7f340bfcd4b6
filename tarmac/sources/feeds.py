"""Readers for the four raw feeds and the scenario table.

A feed is a folder entry ``<name>.parquet`` or ``<name>.csv`` (a file or a
directory of part files).  Each feed has a declared schema: the reader checks
that required columns are present, brings declared columns to their declared
type and fills absent optional ones with typed NULLs, so that later stages
see one stable shape whatever the source format.  Column pruning and filter
pushdown still reach the Parquet scan, because the conforming step is a plain
projection.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.text import null_if_token


class MissingColumnError(KeyError):
    """A feed or table lacks a column its consumers require."""


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


FLIGHT_FEED_SCHEMA = T.StructType(
    _strings(
        "FlightDate", "Airline", "Tail_Number", "Dep_Airport", "Dep_CityName", "DepTime",
        "DepTime_label", "Dep_Delay", "Arr_Airport", "Arr_CityName", "Arr_Delay",
        "Flight_Duration", "Delay_Carrier", "Delay_Weather", "Delay_NAS", "Delay_Security",
        "Delay_LastAircraft",
    )
    + [T.StructField("received_at", T.TimestampType(), True)]
)

CANCEL_FEED_SCHEMA = T.StructType(
    [T.StructField("feed_line", T.LongType(), True)]
    + _strings("FlightDate", "Airline", "Tail_Number", "Dep_Airport", "Arr_Airport", "Cancelled", "Diverted")
)

WEATHER_FEED_SCHEMA = T.StructType(
    _strings("station", "time")
    + [T.StructField(n, T.DoubleType(), True) for n in ("tavg", "tmin", "tmax", "prcp", "snow", "wdir", "wspd", "pres")]
)

AIRPORT_FEED_SCHEMA = T.StructType(
    [T.StructField("feed_line", T.LongType(), True)]
    + _strings("IATA_CODE", "AIRPORT", "CITY", "STATE", "COUNTRY", "LATITUDE", "LONGITUDE")
)

SCENARIO_SCHEMA = T.StructType(
    [T.StructField("scenario_id", T.LongType(), True)]
    + _strings("airport_id", "airline_id", "dep_time_label")
    + [T.StructField(n, T.DoubleType(), True) for n in ("tavg", "prcp", "wspd")]
    + [T.StructField("num_departures_same_slot_airport", T.IntegerType(), True)]
)

FEED_SCHEMAS = {
    "flight_feed": FLIGHT_FEED_SCHEMA,
    "cancel_feed": CANCEL_FEED_SCHEMA,
    "weather_feed": WEATHER_FEED_SCHEMA,
    "airport_feed": AIRPORT_FEED_SCHEMA,
    "delay_scenarios": SCENARIO_SCHEMA,
}


def feed_path(spark: SparkSession, feeds_dir: str, name: str) -> tuple[str, str]:
    """Locate feed ``name`` in ``feeds_dir``; returns ``(path, format)``.

    ``feeds_dir`` may lie on any file system that the session can reach.
    Parquet is preferred; a CSV file or folder with a header row is accepted.
    A missing feed is an error.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for fmt in ("parquet", "csv"):
        path = os.path.join(feeds_dir, f"{name}.{fmt}")
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if place.getFileSystem(conf).exists(place):
            return path, fmt
    raise FileNotFoundError(f"feed {name!r} not found in {feeds_dir}")


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a file as stored: Parquet with its own schema, CSV with a header and all columns as text.

    Quoted CSV text may hold line breaks, so one task reads a file from its
    start: deliver a large feed as a folder of many files.
    """
    if fmt == "csv":
        return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return spark.read.parquet(path)


def conform(df: DataFrame, schema: T.StructType, required: Iterable[str] = (), source: str = "feed") -> DataFrame:
    """Project ``df`` onto ``schema``.

    Required columns must exist (else :class:`MissingColumnError`).  Present
    columns are cast to the declared type (text stays text, so parsing rules
    stay explicit); in text read as another type, null markers are NULL.
    Absent optional columns become typed NULLs.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks required column(s): {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = df.schema[field.name].dataType
            c = F.col(field.name)
            if src != field.dataType and isinstance(src, T.StringType):
                c = null_if_token(c)
            cols.append((c if src == field.dataType else c.cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


#: A scan with fewer partitions reads about a gigabyte at most.
SMALL_SCAN_PARTITIONS = 8


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a small scan over the cores.

    A small feed stored as one Parquet row group is read by a single task,
    which would then parse every row alone.  Only scans of fewer than
    ``SMALL_SCAN_PARTITIONS`` partitions are dealt out anew, whatever the size
    of the cluster, so a large feed is never shuffled for this.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(target, SMALL_SCAN_PARTITIONS):
        return df.repartition(target)
    return df


def read_feed(spark: SparkSession, feeds_dir: str, name: str, required: Iterable[str] = (),
              schema: T.StructType | None = None, keep_source_columns: bool = False) -> DataFrame:
    """Read feed ``name`` from ``feeds_dir``.

    With ``keep_source_columns`` the columns are returned as stored (used
    where a stage maps columns through alias lists); otherwise the result is
    conformed to the declared schema.
    """
    path, fmt = feed_path(spark, feeds_dir, name)
    raw = read_raw(spark, path, fmt)
    if keep_source_columns:
        missing = [c for c in required if c not in raw.columns]
        if missing:
            raise MissingColumnError(f"{name} lacks required column(s): {', '.join(missing)}")
        return raw
    return conform(raw, schema or FEED_SCHEMAS[name], required, name)
