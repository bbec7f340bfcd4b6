"""Data-quality jobs over the feeds, staged tables and warehouse of a feeds folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import round_half_away, clean_code, clean_name, clean_plain_code, parse_day_of_timestamp_text, parse_iso_date, parse_number
from tarmac.operators import quality as Q
from tarmac.operators import staging, warehouse
from tarmac.operators.columns import AIRPORT_ALIASES, WEATHER_ALIASES
from tarmac.plans.pipeline import FlightWarehouse
from tarmac.sources.feeds import read_feed
from tarmac.sources.workdir import materialize_table

STAGED_FLIGHT_REQUIRED = ("FlightDate", "Dep_Airport", "Arr_Airport", "Airline", "Dep_Delay", "Arr_Delay",
                          "DepTime_label")
FLIGHT_FEED_REQUIRED = ("FlightDate", "Dep_Airport", "Airline", "Tail_Number", "Arr_Airport", "DepTime_label",
                        "Dep_Delay", "Arr_Delay")
PROTECTED_COLUMNS = ("FlightDate", "Dep_Airport", "Arr_Airport", "Airline", "Dep_Delay", "Arr_Delay",
                     "is_cancelled", "is_diverted", "date_id", "is_delayed_15")
FACT_NOT_NULL = ("flight_id", "flight_date_id", "dep_airport_id", "airline_id", "cancelled", "diverted",
                 "is_delayed_15")
TEXT_LIMITS = {
    "dim_airport": {"airport_id": 50},
    "dim_weather": {"airport_id": 50},
    "dim_airline": {"airline_id": 50},
    "fact_flights": {"dep_airport_id": 50, "arr_airport_id": 50, "airline_id": 50, "tail_number": 20,
                     "dep_time_label": 10},
}
NUMBER_LIMITS = {
    "dim_airport": {"latitude": 1000.0, "longitude": 1000.0},
    "dim_weather": {"tavg": 1000.0, "prcp": 10000.0, "wspd": 1000.0},
    "fact_flights": {c: 10000.0 for c in warehouse.FACT_DELAY_SOURCES},
}
NOT_NULL = {
    "dim_date": warehouse.DIM_DATE_COLUMNS,
    "dim_airport": ("airport_id",),
    "dim_airline": ("airline_id",),
    "dim_weather": ("weather_id", "airport_id", "date_id"),
    "fact_flights": FACT_NOT_NULL,
}
WAREHOUSE_KEYS = (("dim_date", ("date_id",)), ("dim_airport", ("airport_id",)), ("dim_airline", ("airline_id",)),
                  ("dim_weather", ("weather_id",)), ("dim_weather", ("airport_id", "date_id")),
                  ("fact_flights", ("flight_id",)))
REFERENCES = (("fact_flights", "flight_date_id", "dim_date", "date_id"),
              ("fact_flights", "dep_airport_id", "dim_airport", "airport_id"),
              ("fact_flights", "arr_airport_id", "dim_airport", "airport_id"),
              ("fact_flights", "airline_id", "dim_airline", "airline_id"),
              ("fact_flights", "weather_id", "dim_weather", "weather_id"),
              ("dim_weather", "airport_id", "dim_airport", "airport_id"),
              ("dim_weather", "date_id", "dim_date", "date_id"))


def check_required_columns(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Whether each feed and staged table has the columns its consumers need (schema inspection only)."""
    p = FlightWarehouse(spark, feeds_dir)
    rows = [("flight_feed", c, c in p.flight_feed.columns) for c in FLIGHT_FEED_REQUIRED]
    rows += [("cancel_feed", c, c in p.cancel_feed.columns) for c in staging.CANCEL_KEYS]
    rows += [("weather_feed", t, not set(WEATHER_ALIASES[t]).isdisjoint(p.weather_feed.columns))
             for t in ("airport_id", "date")]
    rows += [("airport_feed", "airport_id", not set(AIRPORT_ALIASES["airport_id"]).isdisjoint(p.airport_feed.columns))]
    staged = {
        "ingest_flights": (p.flights, STAGED_FLIGHT_REQUIRED),
        "ingest_cancelled": (p.flagged_flights, STAGED_FLIGHT_REQUIRED + ("is_cancelled", "is_diverted")),
        "ingest_airports": (p.airports, tuple(AIRPORT_ALIASES)),
        "ingest_weather": (p.weather, ("airport_id", "date", "tavg", "prcp", "wspd")),
    }
    for table, (df, cols) in staged.items():
        rows += [(table, c, c in df.columns) for c in cols]
    return Q.presence_table(spark, rows)


def _text(c: str):
    return F.col(c).cast("string")


def check_not_null(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Missing business keys in the feeds (by the reading rules) and NULLs in the fact's not-null columns."""
    p = FlightWarehouse(spark, feeds_dir)
    parts = [
        Q.null_counts(p.flight_feed, "flight_feed", {
            "FlightDate": parse_iso_date(_text("FlightDate")).isNull(),
            "Dep_Airport": clean_code(_text("Dep_Airport")).isNull(),
            "Airline": clean_name(_text("Airline")).isNull()}),
        Q.null_counts(p.cancel_feed, "cancel_feed", {
            "FlightDate": parse_iso_date(_text("FlightDate")).isNull(),
            "Airline": clean_name(_text("Airline")).isNull(),
            "Dep_Airport": clean_code(_text("Dep_Airport")).isNull(),
            "Tail_Number": clean_name(_text("Tail_Number")).isNull()}),
        Q.null_counts(p.weather_feed, "weather_feed", {
            "station": clean_code(_text("station")).isNull(),
            "time": parse_day_of_timestamp_text(_text("time")).isNull()}),
        Q.null_counts(p.airport_feed, "airport_feed", {"IATA_CODE": clean_code(_text("IATA_CODE")).isNull()}),
        Q.null_counts(p.fact_flights, "fact_flights", {c: F.col(c).isNull() for c in FACT_NOT_NULL}),
    ]
    return Q.union_all(parts)


def check_code_format(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Codes in staged tables that are not three ASCII capitals."""
    p = FlightWarehouse(spark, feeds_dir)
    return Q.union_all([
        Q.code_format_violations(p.flights, "ingest_flights", ["Dep_Airport", "Arr_Airport"]),
        Q.code_format_violations(p.airports, "ingest_airports", ["airport_id"]),
        Q.code_format_violations(p.weather, "ingest_weather", ["airport_id"]),
    ])


def check_non_negative(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Negative delays in the raw feed, and (always 0) in the staged flights."""
    p = FlightWarehouse(spark, feeds_dir)
    raw = staging.conform_flight_feed(p.flight_feed)
    return Q.union_all([
        Q.negative_counts(raw, "flight_feed", {c: parse_number(c) for c in staging.DELAY_COLUMNS}),
        Q.negative_counts(p.flights, "ingest_flights", {c: F.col(c) for c in staging.DELAY_COLUMNS}),
    ])


def check_all_null_columns(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Staged-table columns without any value, apart from the protected ones; empty means passed."""
    p = FlightWarehouse(spark, feeds_dir)
    tables = {"ingest_flights": p.flights, "ingest_cancelled": p.flagged_flights, "ingest_airports": p.airports,
              "ingest_weather": p.weather, "enrich_flights": p.enriched_flights}
    return Q.union_all([Q.all_null_columns(df, name, PROTECTED_COLUMNS) for name, df in tables.items()])


def type_bounds(p: FlightWarehouse) -> DataFrame:
    """Values of the warehouse tables, before casting, that would not fit their declared types."""
    values = {
        "dim_airport": warehouse.dim_airport_values(p.airports),
        "dim_weather": p.weather.select("airport_id", *[round_half_away(c, 2).alias(c) for c in ("tavg", "prcp", "wspd")]),
        "dim_airline": p.dim_airline,
        "fact_flights": p.fact_values,
    }
    parts = []
    for table, df in values.items():
        if table in TEXT_LIMITS:
            parts.append(Q.length_violations(df, table, TEXT_LIMITS[table]))
        if table in NUMBER_LIMITS:
            parts.append(Q.magnitude_violations(df, table, NUMBER_LIMITS[table]))
    return Q.union_all(parts)


def check_type_bounds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Text lengths and decimal magnitudes that break the warehouse types."""
    return type_bounds(FlightWarehouse(spark, feeds_dir))


def checked_tables(p: FlightWarehouse) -> dict[str, DataFrame]:
    """The five warehouse tables as built, the fact materialised once.

    Key and reference checks read the fact several times, a column or two
    each; a stored table keeps their plans from nesting the pipeline again.
    """
    p.store_values()
    tables = p.tables()
    tables["fact_flights"] = materialize_table(tables["fact_flights"])
    return tables


def unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate key values in the warehouse tables."""
    return Q.union_all([Q.duplicate_keys(tables[t], t, keys) for t, keys in WAREHOUSE_KEYS])


def check_unique(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Duplicate keys in the warehouse and in the raw keys the cleaning deduplicates."""
    p = FlightWarehouse(spark, feeds_dir)
    codes = p.airport_feed.select(clean_plain_code(F.col("IATA_CODE").cast("string")).alias("IATA_CODE")) \
        .where(F.col("IATA_CODE").isNotNull())
    canc = p.cancel_feed.select(
        parse_iso_date(F.col("FlightDate").cast("string")).alias("FlightDate"),
        clean_name(F.col("Airline").cast("string")).alias("Airline"),
        clean_code(F.col("Dep_Airport").cast("string")).alias("Dep_Airport"),
        clean_name(F.col("Tail_Number").cast("string")).alias("Tail_Number")).na.drop()
    return Q.union_all([unique_keys(checked_tables(p)),
                        Q.duplicate_keys(codes, "airport_feed", ["IATA_CODE"]),
                        Q.duplicate_keys(canc, "cancel_feed", list(staging.CANCEL_KEYS))])


def foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Unresolved references of the star schema."""
    return Q.union_all([Q.orphan_references(tables[c], c, cc, tables[pt], pt, pc) for c, cc, pt, pc in REFERENCES])


def check_foreign_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Star-schema references that do not resolve."""
    return foreign_keys(checked_tables(FlightWarehouse(spark, feeds_dir)))


def not_null_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs in the warehouse's not-null columns."""
    return Q.union_all([Q.null_counts(tables[t], t, {c: F.col(c).isNull() for c in cols})
                        for t, cols in NOT_NULL.items()])


def warehouse_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key, reference and not-null violations of built tables as (check, table_name, column_name, violations)."""
    uniq = unique_keys(tables).select(F.lit("unique").alias("check"), "table_name",
                                      F.col("key_columns").alias("column_name"), "violations")
    refs = foreign_keys(tables).select(F.lit("reference").alias("check"), F.col("child").alias("table_name"),
                                       F.col("parent").alias("column_name"), "violations")
    nulls = not_null_rules(tables).select(F.lit("not_null").alias("check"), "table_name", "column_name",
                                          "violations")
    return uniq.unionByName(refs).unionByName(nulls)


RAW_FEEDS = ("flight_feed", "cancel_feed", "weather_feed", "airport_feed")


def feed_contents(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows, filled values and distinct values of every column of the four raw feeds, to check a delivery.

    Fails before reading anything if a feed is missing.
    """
    feeds = {name: read_feed(spark, feeds_dir, name) for name in RAW_FEEDS}
    return reduce(DataFrame.union, [Q.column_contents(df, name) for name, df in feeds.items()])


def repeated_reports(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Departures that the flight feed reports more than once with different values."""
    return Q.repeated_reports(staging.drop_repeats(FlightWarehouse(spark, feeds_dir).complete_flights))
