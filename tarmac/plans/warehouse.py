"""Warehouse jobs: the dimension and fact tables, the checked full reload.

A stored warehouse is a :mod:`store <tarmac.sources.versions>`: its five tables
change together, by one switch of a pointer file.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import quality
from tarmac.plans.pipeline import FlightWarehouse
from tarmac.sources.sinks import replace_table
from tarmac.sources.versions import current_parts, new_part, publish
from tarmac.sources.workdir import materialize_table, shared_dir

WAREHOUSE_TABLES = ("dim_date", "dim_airport", "dim_airline", "dim_weather", "fact_flights")

# Declared warehouse schemas (text lengths are checked separately: Spark strings are unbounded).
WAREHOUSE_SCHEMAS = {
    "dim_date": "date_id int, full_date date, year int, month int, day int, day_of_week int, day_name string, "
                "week_of_year int, is_weekend boolean",
    "dim_airport": "airport_id string, name string, city string, state string, country string, "
                   "latitude decimal(9,6), longitude decimal(9,6)",
    "dim_airline": "airline_id string, airline_name string",
    "dim_weather": "weather_id bigint, airport_id string, date_id int, tavg decimal(5,2), prcp decimal(6,2), "
                   "wspd decimal(5,2)",
    "fact_flights": "flight_id bigint, flight_date_id int, dep_airport_id string, arr_airport_id string, "
                    "airline_id string, weather_id bigint, tail_number string, dep_time_label string, "
                    "dep_delay_min decimal(6,2), arr_delay_min decimal(6,2), cancelled boolean, diverted boolean, "
                    "is_delayed_15 boolean, carrier_delay_min decimal(6,2), weather_delay_min decimal(6,2), "
                    "nas_delay_min decimal(6,2), security_delay_min decimal(6,2), "
                    "late_aircraft_delay_min decimal(6,2)",
}


def read_stored(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """A stored warehouse table read with its declared schema (an empty table has no data files)."""
    parts = current_parts(spark, warehouse_dir)
    if not parts:
        raise FileNotFoundError(f"no warehouse in {warehouse_dir}")
    reader = spark.read.schema(WAREHOUSE_SCHEMAS[name])
    # Read one by one, as each part is partitioned by day on its own.
    return reduce(DataFrame.unionByName, [reader.parquet(os.path.join(part, name)) for part in parts])


def dim_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Gap-free calendar over the flight days."""
    return FlightWarehouse(spark, feeds_dir).dim_date


def dim_airport(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Airport dimension."""
    return FlightWarehouse(spark, feeds_dir).dim_airport


def dim_airline(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Airline dimension."""
    return FlightWarehouse(spark, feeds_dir).dim_airline


def dim_weather(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Weather dimension with surrogate keys."""
    return FlightWarehouse(spark, feeds_dir).dim_weather


def fact_flights(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Flight fact with surrogate and weather keys."""
    return FlightWarehouse(spark, feeds_dir).fact_flights


class WarehouseCheckError(RuntimeError):
    """The built tables break a key, bound, not-null or reference rule; nothing was written."""


def default_warehouse_dir(spark: SparkSession, feeds_dir: str) -> str:
    """The shared folder holding the warehouse built from ``feeds_dir``."""
    return shared_dir(spark, "warehouse", os.path.abspath(feeds_dir) if "://" not in feeds_dir else feeds_dir)


def refuse_on(violations: DataFrame) -> None:
    """Raise an error that lists the violations, if there are any."""
    bad = [r for r in violations.where(F.col("violations") > 0).collect()]
    if bad:
        detail = "; ".join(f"{r['table_name']}.{r['column_name']}: {r['violations']}" for r in bad)
        raise WarehouseCheckError(f"warehouse load refused: {detail}")


def build_checked_tables(p: FlightWarehouse) -> dict[str, DataFrame]:
    """Build the five tables and run every pre-load check; raise on any violation.

    The feeds are cleaned and joined once.  Type bounds are checked on the
    stored values before any cast; the calendar, the airlines and the numbered
    fact come from the same values.  All tables are stored in the session's
    checkpoint folder before the key, reference and not-null checks and the
    writes read them, so a lost executor does not force a rerun from the feeds.
    Only the small violation summaries reach the driver.
    """
    p.store_values()
    refuse_on(quality.type_bounds(p))
    tables = {name: materialize_table(table) for name, table in p.tables().items()}
    refuse_on(quality.warehouse_violations(tables))
    return tables


def write_part(tables: dict[str, DataFrame], part: str) -> None:
    """Write rows of all tables to a new part of a warehouse, which stays unseen until it is published.

    The fact is partitioned by its day key, so stored-warehouse reports prune
    whole days; within a day, files are sorted by airport and airline so
    Parquet statistics let equality filters skip row groups.
    """
    for name in WAREHOUSE_TABLES:
        path = os.path.join(part, name)
        if name == "fact_flights":
            # rebalance: AQE splits a day that holds a large share of the flights into several writers.
            fact = tables[name].hint("rebalance", "flight_date_id").sortWithinPartitions(
                "flight_date_id", "dep_airport_id", "airline_id")
            replace_table(fact, path, partition_by=["flight_date_id"])
        else:
            replace_table(tables[name], path)


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame], warehouse_dir: str) -> None:
    """Replace the content of all five tables in one step."""
    part = new_part(warehouse_dir)
    write_part(tables, part)
    publish(spark, warehouse_dir, [part])


def stored_row_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """(table_name, row_count) of the stored tables, counted from storage."""
    parts = [read_stored(spark, warehouse_dir, n).select(
        F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in WAREHOUSE_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_warehouse(spark: SparkSession, feeds_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Fully reload the star schema after checking it; returns rows stored per table.

    Checks run before any write; on a violation nothing is written and the
    previous tables stay.  Surrogate keys restart at 1 on every load.  The new
    tables replace the old ones all at once when all are written, so a load
    that stops at any point leaves the old tables, and a rerun the same tables
    as one clean load.
    """
    warehouse_dir = warehouse_dir or default_warehouse_dir(spark, feeds_dir)
    tables = build_checked_tables(FlightWarehouse(spark, feeds_dir))
    replace_tables(spark, tables, warehouse_dir)
    return stored_row_counts(spark, warehouse_dir)


def warehouse_reload(spark: SparkSession, feeds_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Run the full load twice on the same input; the second run must leave the first run's tables."""
    warehouse_dir = warehouse_dir or default_warehouse_dir(spark, feeds_dir)
    load_warehouse(spark, feeds_dir, warehouse_dir).collect()
    return load_warehouse(spark, feeds_dir, warehouse_dir)


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The five warehouse tables with their declared columns and no rows."""
    return {name: spark.createDataFrame([], schema) for name, schema in WAREHOUSE_SCHEMAS.items()}


def create_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Replace the five tables with empty ones of the declared schemas; returns their row counts (all 0)."""
    replace_tables(spark, empty_tables(spark), warehouse_dir)
    return stored_row_counts(spark, warehouse_dir)


#: Columns that hold a value in every row.
REQUIRED_COLUMNS = {
    "dim_date": ("date_id", "full_date", "year", "month", "day", "day_of_week", "day_name", "week_of_year", "is_weekend"),
    "dim_airport": ("airport_id",),
    "dim_airline": ("airline_id",),
    "dim_weather": ("weather_id", "airport_id", "date_id"),
    "fact_flights": ("flight_id", "flight_date_id", "dep_airport_id", "airline_id", "cancelled", "diverted", "is_delayed_15"),
}


def stored_columns(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One row per column of the stored tables, as readers see them, with the table's number of rows."""
    rows = []
    for name, required in REQUIRED_COLUMNS.items():
        table = read_stored(spark, warehouse_dir, name)
        n = table.count()
        rows += [(name, column, i, kind, column in required, n) for i, (column, kind) in enumerate(table.dtypes, 1)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, "
                                       "required boolean, row_count bigint")


def export_jdbc(spark: SparkSession, warehouse_dir: str, url: str, properties: dict[str, str],
                mode: str = "overwrite", num_partitions: int = 8) -> None:
    """Copy the stored tables to an external database through Spark's JDBC writer.

    Each table is written by ``num_partitions`` parallel connections; the
    database's driver must be on the classpath.
    """
    for name in WAREHOUSE_TABLES:
        df = read_stored(spark, warehouse_dir, name)
        df.repartition(num_partitions).write.jdbc(url, name, mode=mode, properties=properties)
