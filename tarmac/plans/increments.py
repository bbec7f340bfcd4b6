"""Loading the warehouse batch by batch as flights come in.

A batch is one calendar quarter (UTC) of receipt times.  It becomes one part of
the stored warehouse: the rows that it adds to each table, and a row of the log
``loaded_batches``.  Both take effect in the same step, so a batch is loaded as
a whole or not at all, and one that is already in the log is not loaded again.
What a batch costs depends on its own flights, not on those loaded before.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import staging, warehouse
from tarmac.plans import quality
from tarmac.plans.pipeline import FlightWarehouse
from tarmac.plans.warehouse import WAREHOUSE_SCHEMAS, default_warehouse_dir, read_stored, refuse_on, write_part
from tarmac.sources.feeds import read_feed, spread_small_scan
from tarmac.sources.sinks import replace_table
from tarmac.sources.versions import current_parts, new_part, publish
from tarmac.sources.workdir import materialize

LOG = "loaded_batches"
LOG_SCHEMA = "batch_start date, rows_read bigint, flights_added bigint, flight_days bigint, total_flights bigint"


def _feed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return read_feed(spark, feeds_dir, "flight_feed", (*staging.FLIGHT_KEYS, "received_at"), keep_source_columns=True)


def _next_quarter(start: dt.date) -> dt.date:
    return dt.date(start.year + start.month // 10, (start.month + 2) % 12 + 1, 1)


def read_log(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One row per loaded batch."""
    parts = current_parts(spark, warehouse_dir)
    if not parts:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(*[os.path.join(part, LOG) for part in parts])


def _stored(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The tables as loaded so far."""
    if current_parts(spark, warehouse_dir):
        return {name: read_stored(spark, warehouse_dir, name) for name in WAREHOUSE_SCHEMAS}
    return {name: spark.createDataFrame([], schema) for name, schema in WAREHOUSE_SCHEMAS.items()}


def _new_days(old: DataFrame, flights: DataFrame) -> DataFrame:
    """Calendar days that the flights add before the first or after the last day so far."""
    known = old.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    bounds = known.union(flights.agg(F.min("FlightDate"), F.max("FlightDate"))).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    days = bounds.where("lo is not null").select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return days.select(*warehouse.calendar_columns(F.col("d"))).join(old.select("date_id"), "date_id", "left_anti")


def load_batch(spark: SparkSession, feeds_dir: str, warehouse_dir: str, start: dt.date) -> None:
    """Load the flights received in the quarter that begins on ``start``; does nothing if they are loaded already.

    The calendar grows to cover the new flights, also backwards; a weather row
    is loaded once the calendar covers its day; airlines are added as they
    appear; airports come with the first batch.  Loaded rows keep their keys.
    The batch is refused, and nothing changes, if its rows break a check of
    the full load.  Only one batch may be loaded at a time.
    """
    parts = current_parts(spark, warehouse_dir)
    log = read_log(spark, warehouse_dir)
    if log.where(F.col("batch_start") == F.lit(start)).count():
        return
    old = _stored(spark, warehouse_dir)
    begin, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (start, _next_quarter(start)))
    feed = _feed(spark, feeds_dir).where((F.col("received_at") >= F.lit(begin)) & (F.col("received_at") < F.lit(end)))

    p = FlightWarehouse(spark, feeds_dir)
    p.flight_feed = spread_small_scan(feed)
    p.flights = materialize(p.flights)  # read by each new table and check
    p.complete_flights = p.flights
    days = materialize(_new_days(old["dim_date"], p.flights))
    last = {key: old[table].agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
            for table, key in (("dim_weather", "weather_id"), ("fact_flights", "flight_id"))}

    weather = p.weather.withColumn("date_id", warehouse.date_key("date"))
    added = warehouse.keyed_weather(weather.join(days.select("date_id"), "date_id", "left_semi")).withColumn(
        "weather_id", F.col("weather_id") + last["weather_id"])
    added = materialize(added)
    keys = old["dim_weather"].select("airport_id", "date_id", "weather_id").union(added.select("airport_id", "date_id", "weather_id"))
    p.weather_keyed = weather.join(keys, ["airport_id", "date_id"]).drop("date_id")

    refuse_on(quality.type_bounds(p))
    new = {
        "dim_date": days.select(*warehouse.DIM_DATE_COLUMNS),
        "dim_airport": p.dim_airport if not parts else p.dim_airport.limit(0),
        "dim_airline": p.dim_airline.join(old["dim_airline"].select("airline_id"), "airline_id", "left_anti"),
        "dim_weather": warehouse.dim_weather(added.drop("date_id")),
        "fact_flights": materialize(p.fact_flights.withColumn("flight_id", F.col("flight_id") + last["flight_id"])),
    }
    # New flights have higher keys than all before, so they need comparing with each other only.
    refuse_on(quality.warehouse_violations(
        {name: rows if name == "fact_flights" else old[name].unionByName(rows) for name, rows in new.items()}))

    counts = p.flights.agg(F.count(F.lit(1)).alias("flights_added"), F.count_distinct("FlightDate").alias("flight_days"))
    entry = counts.select(F.lit(start).alias("batch_start"), F.lit(feed.count()).alias("rows_read"), "flights_added", "flight_days",
                          (F.col("flights_added") + old["fact_flights"].count()).alias("total_flights"))
    part = new_part(warehouse_dir)
    write_part(new, part)
    replace_table(entry, os.path.join(part, LOG))
    publish(spark, warehouse_dir, [*parts, part])


def incremental_load(spark: SparkSession, feeds_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every batch of the flight feed that the warehouse lacks, earliest first; returns the log of all batches.

    After the last batch the tables equal those of a full load, except for
    which row has which surrogate key.  A run that stopped goes on with the
    batch that it was loading.  Flights without a receipt time belong to no batch and are an error.
    """
    warehouse_dir = warehouse_dir or default_warehouse_dir(spark, feeds_dir) + "-batches"
    # Whole days since 1970, so that the session's time zone has no say.
    day = F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    quarters = [r[0] for r in _feed(spark, feeds_dir).select(F.trunc(day, "quarter").alias("q")).distinct().collect()]
    if None in quarters:
        raise ValueError("flight_feed has rows without received_at")
    for start in sorted(quarters):
        load_batch(spark, feeds_dir, warehouse_dir, start)
    return read_log(spark, warehouse_dir)
