"""Cleaning of the raw feeds into staged tables, and the joins that enrich flights.

Every function is a lazy ``DataFrame -> DataFrame`` transform.  Row counts
are preserved where the business rule says so (the flag and enrichment joins
only annotate), and every step that needs data movement is a plain
aggregate or equi-join that Spark can partially aggregate, broadcast or split
for skew as the runtime sizes dictate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import (
    clean_code, clean_name, clean_plain_code, date_key, empty_to_null, flag_from_number, flag_from_text,
    null_if_token, parse_day_of_timestamp_text, parse_iso_date, parse_number,
    reads_as_number, to_double,
)
from tarmac.operators.columns import AIRPORT_ALIASES, CANCEL_FLAG_ALIASES, WEATHER_ALIASES, map_columns
from tarmac.sources.feeds import FLIGHT_FEED_SCHEMA, MissingColumnError, conform

FLIGHT_KEYS = ("FlightDate", "Dep_Airport", "Airline")
CANCEL_KEYS = ("FlightDate", "Airline", "Dep_Airport", "Tail_Number")
DELAY_COLUMNS = ("Dep_Delay", "Arr_Delay", "Delay_Carrier", "Delay_Weather", "Delay_NAS",
                 "Delay_Security", "Delay_LastAircraft")
NUMERIC_FLIGHT_COLUMNS = ("Dep_Delay", "Arr_Delay", "Flight_Duration", "Delay_Carrier", "Delay_Weather",
                          "Delay_NAS", "Delay_Security", "Delay_LastAircraft")
STAGED_FLIGHT_COLUMNS = (
    "FlightDate", "Airline", "Tail_Number", "Dep_Airport", "Dep_CityName", "DepTime", "dep_hour",
    "DepTime_label", "Dep_Delay", "Arr_Airport", "Arr_CityName", "Arr_Delay", "Flight_Duration",
    "Delay_Carrier", "Delay_Weather", "Delay_NAS", "Delay_Security", "Delay_LastAircraft", "received_at",
)
WEATHER_METRICS = ("tavg", "prcp", "wspd", "tmin", "tmax", "snow")
SUMMED_WEATHER = ("prcp", "snow")


# --------------------------------------------------------------------------- flights

def conform_flight_feed(raw: DataFrame) -> DataFrame:
    """Declared flight-feed shape; ``CRSDepTime`` stands in when ``DepTime`` is absent."""
    if "DepTime" not in raw.columns and "CRSDepTime" in raw.columns:
        raw = raw.withColumnRenamed("CRSDepTime", "DepTime")
    return conform(raw, FLIGHT_FEED_SCHEMA, FLIGHT_KEYS, "flight_feed")


def parse_flights(feed: DataFrame) -> DataFrame:
    """Typed flight rows: null markers to NULL, keys stripped, airports upper-cased, numbers parsed."""
    cols: dict[str, Column] = {
        "FlightDate": parse_iso_date(F.col("FlightDate")),
        "Airline": clean_name("Airline"),
        "Tail_Number": clean_name("Tail_Number"),
        "Dep_Airport": clean_code("Dep_Airport"),
        "Dep_CityName": null_if_token("Dep_CityName"),
        "DepTime": F.floor(parse_number("DepTime")).try_cast("int"),
        "DepTime_label": null_if_token("DepTime_label"),
        "Arr_Airport": clean_code("Arr_Airport"),
        "Arr_CityName": null_if_token("Arr_CityName"),
        "received_at": F.col("received_at"),
    }
    # One rule over an array: written out for each column, the code of this step would be too long for the JVM to compile.
    numbers = F.transform(F.array(*NUMERIC_FLIGHT_COLUMNS), parse_number)
    for i, c in enumerate(NUMERIC_FLIGHT_COLUMNS):
        cols[c] = F.col("_numbers")[i]
    order = [c for c in STAGED_FLIGHT_COLUMNS if c != "dep_hour"]
    return feed.withColumn("_numbers", numbers).select(*[cols[c].alias(c) for c in order])


def drop_missing_keys(df: DataFrame, keys=FLIGHT_KEYS) -> DataFrame:
    """Rows whose required fields are all present."""
    return df.na.drop(how="any", subset=list(keys))


def drop_repeats(df: DataFrame) -> DataFrame:
    """Rows equal in every column count once (NULL equals NULL); partial aggregation merges repeats map-side."""
    return df.dropDuplicates()


def add_departure_hour(df: DataFrame) -> DataFrame:
    """``dep_hour`` = HHMM clock time floor-divided by 100; NULL outside 0-23 (2400 and negatives)."""
    hour = F.floor(F.col("DepTime") / F.lit(100)).cast("int")
    cols = [c for c in df.columns if c != "dep_hour"]
    out = df.withColumn("dep_hour", F.when(hour.between(0, 23), hour))
    idx = cols.index("DepTime") + 1 if "DepTime" in cols else len(cols)
    return out.select(*cols[:idx], "dep_hour", *cols[idx:])


def clip_delays(df: DataFrame, columns=DELAY_COLUMNS) -> DataFrame:
    """Negative delays become 0; NULL stays NULL."""
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)) for c in columns if c in df.columns})


def complete_flights(feed: DataFrame) -> DataFrame:
    """Parsed flight rows with all required fields; repeats are still there and delays may be negative."""
    return conform_flight_feed(feed).transform(parse_flights).transform(drop_missing_keys)


def clean_flights(feed: DataFrame) -> DataFrame:
    """Staged flights: parse, drop incomplete rows, drop repeats, derive the hour, clip delays (in that order)."""
    return complete_flights(feed).transform(drop_repeats).transform(add_departure_hour).transform(clip_delays)


REJECT_COLUMNS = ("FlightDate", "Airline", "Dep_Airport", "Arr_Airport", "Tail_Number", "Dep_Delay", "received_at")


def flight_rejects(feed: DataFrame) -> DataFrame:
    """Raw flight rows cleaning drops for a missing required field, with the first missing field as reason."""
    feed = conform_flight_feed(feed)
    date = parse_iso_date(F.col("FlightDate"))
    dep = clean_code("Dep_Airport")
    airline = clean_name("Airline")
    reason = (F.when(date.isNull(), F.lit("FlightDate"))
              .when(dep.isNull(), F.lit("Dep_Airport"))
              .when(airline.isNull(), F.lit("Airline")))
    return (feed.select(reason.alias("reason"), *REJECT_COLUMNS)
            .where(F.col("reason").isNotNull()))


# --------------------------------------------------------------------------- airports

def first_by_order(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Per key, the row with the smallest ``order_col`` (file position).

    Expressed as ``min_by`` over a struct so Spark aggregates partially on the
    map side: a key that holds a large share of rows never lands whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])


def with_file_order(raw: DataFrame, order_col: str) -> DataFrame:
    """Ensure a file-order column: use ``order_col`` when present, else capture the scan position."""
    if order_col in raw.columns:
        return raw
    return raw.withColumn(order_col, F.monotonically_increasing_id())


def airport_codes(raw: DataFrame) -> DataFrame:
    """The cleaned code of each airport listing, NULL where it is blank."""
    mapped, _ = map_columns(raw, {"airport_id": AIRPORT_ALIASES["airport_id"]}, required=["airport_id"], source="airport feed")
    return mapped.select(clean_plain_code(F.col("airport_id").cast("string")).alias("airport_id"))


def clean_airports(raw: DataFrame, order_col: str = "feed_line") -> DataFrame:
    """Staged airports: one row per normalised code, first listing wins, coordinates parsed."""
    raw = with_file_order(raw, order_col)
    mapped, _ = map_columns(raw, AIRPORT_ALIASES, required=["airport_id"], keep=[order_col], source="airport feed")
    for c in AIRPORT_ALIASES:
        if c not in mapped.columns:
            mapped = mapped.withColumn(c, F.lit(None).cast("string"))
    staged = mapped.select(
        clean_plain_code(F.col("airport_id").cast("string")).alias("airport_id"),
        *[empty_to_null(F.col(c).cast("string")).alias(c) for c in ("name", "city", "state", "country")],
        to_double("latitude", mapped.schema["latitude"].dataType).alias("latitude"),
        to_double("longitude", mapped.schema["longitude"].dataType).alias("longitude"),
        F.col(order_col),
    ).where(F.col("airport_id").isNotNull())
    return first_by_order(staged, ["airport_id"], order_col).select(
        "airport_id", "name", "city", "state", "country", "latitude", "longitude")


# --------------------------------------------------------------------------- weather

def parse_weather(raw: DataFrame, keep_incomplete: bool = False) -> DataFrame:
    """Weather readings with mapped names, clean keys and numeric measures (NaN as NULL); those without a key are dropped."""
    mapped, _ = map_columns(raw, WEATHER_ALIASES, required=["airport_id", "date"], source="weather feed")
    cols = [clean_plain_code(F.col("airport_id").cast("string")).alias("airport_id")]
    date_type = mapped.schema["date"].dataType
    if isinstance(date_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        cols.append(F.to_date("date").alias("date"))
    else:
        cols.append(parse_day_of_timestamp_text(F.col("date").cast("string")).alias("date"))
    for m in WEATHER_METRICS:
        if m in mapped.columns:
            cols.append(to_double(m, mapped.schema[m].dataType).alias(m))
        else:
            cols.append(F.lit(None).cast("double").alias(m))
    readings = mapped.select(*cols)
    return readings if keep_incomplete else readings.na.drop(subset=["airport_id", "date"])


def weather_daily(readings: DataFrame) -> DataFrame:
    """One row per airport and day: means of temperatures and wind, sums (0 when none) of precipitation and snow."""
    aggs = []
    for m in WEATHER_METRICS:
        if m in SUMMED_WEATHER:
            aggs.append(F.coalesce(F.sum(m), F.lit(0.0)).alias(m))
        else:
            aggs.append(F.avg(m).alias(m))
    return readings.groupBy("airport_id", "date").agg(*aggs)


def clean_weather(raw: DataFrame) -> DataFrame:
    """Staged weather: parsed readings rolled up to airport-days."""
    return weather_daily(parse_weather(raw))


# --------------------------------------------------------------------------- cancellations

def cancellation_keys() -> list[Column]:
    """The cleaned columns that a cancellation is matched by."""
    return [parse_iso_date(F.col("FlightDate").cast("string")).alias("FlightDate"),
            clean_name(F.col("Airline").cast("string")).alias("Airline"),
            clean_code(F.col("Dep_Airport").cast("string")).alias("Dep_Airport"),
            clean_name(F.col("Tail_Number").cast("string")).alias("Tail_Number")]


def clean_cancellations(raw: DataFrame, order_col: str = "feed_line") -> DataFrame:
    """Cancellation rows with clean keys, complete keys only, first row (by file order) per key.

    Flag columns are mapped by their alias lists and kept as text; absent
    flags are NULL here and false after :func:`decode_flags`.
    """
    raw = with_file_order(raw, order_col)
    missing = [c for c in CANCEL_KEYS if c not in raw.columns]
    if missing:
        raise MissingColumnError(f"cancellation feed lacks required column(s): {', '.join(missing)}")
    mapped, absent = map_columns(raw, CANCEL_FLAG_ALIASES, keep=[*CANCEL_KEYS, order_col], source="cancellation feed")
    flags = [(F.lit(None) if c in absent else F.col(c)).cast("string").alias(c) for c in CANCEL_FLAG_ALIASES]
    parsed = mapped.select(*cancellation_keys(), *flags, order_col).na.drop(subset=list(CANCEL_KEYS))
    return first_by_order(parsed, list(CANCEL_KEYS), order_col)


def decode_flags(kept: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Boolean ``is_cancelled`` / ``is_diverted`` from the kept cancellation rows.

    The reading mode is decided per column over all kept rows: when any value
    reads as a number the column is numeric (non-zero is true), otherwise it
    is text (1, y, yes, true, t).  Both modes come from one scalar aggregate,
    evaluated by Spark as a scalar subquery, so nothing is collected by hand.
    ``carry`` names further columns to keep, which come first.
    """
    modes = kept.select(F.struct(
        *[F.coalesce(F.bool_or(reads_as_number(src)), F.lit(False)).alias(src) for src in ("Cancelled", "Diverted")]
    )).scalar()
    out = {}
    for src, target in (("Cancelled", "is_cancelled"), ("Diverted", "is_diverted")):
        out[target] = F.when(modes[src], flag_from_number(src)).otherwise(flag_from_text(src))
    return kept.select(*carry, *CANCEL_KEYS, *[v.alias(k) for k, v in out.items()])


def attach_cancellations(flights: DataFrame, flags: DataFrame, matched_col: str | None = None) -> DataFrame:
    """Left join the decoded flags on (date, airline, departure airport, tail); unmatched flights get false.

    The right side is unique per key, so the row count of ``flights`` is kept.
    A NULL tail number never matches.  ``matched_col`` names an extra boolean
    column that tells whether a row was found at all.
    """
    right = flags.select(*[F.col(k).alias(f"_c_{k}") for k in CANCEL_KEYS], "is_cancelled", "is_diverted")
    cond = [F.col(k) == F.col(f"_c_{k}") for k in CANCEL_KEYS]
    joined = flights.join(right, cond, "left")
    return joined.select(
        *flights.columns,
        F.coalesce(F.col("is_cancelled"), F.lit(False)).alias("is_cancelled"),
        F.coalesce(F.col("is_diverted"), F.lit(False)).alias("is_diverted"),
        *([F.col("_c_FlightDate").isNotNull().alias(matched_col)] if matched_col else []),
    )


# --------------------------------------------------------------------------- enrichment

WEATHER_JOIN_COLUMNS = ("weather_airport_id", "tavg", "prcp", "wspd", "tmin", "tmax", "snow")
AIRPORT_JOIN_COLUMNS = ("dep_airport_name", "dep_city", "dep_state", "dep_country", "dep_latitude", "dep_longitude")


def add_date_key(df: DataFrame, date_col: str = "FlightDate", key_col: str = "date_id") -> DataFrame:
    """Integer ``yyyymmdd`` key of the flight day."""
    return df.withColumn(key_col, date_key(date_col))


def join_weather(flights: DataFrame, daily_weather: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Left join same-day departure-airport weather; adds ``weather_airport_id`` and the metrics.

    ``daily_weather`` is unique per (airport, day), so no flight is duplicated.
    ``extra`` names further right-side columns to carry (the warehouse carries
    the weather surrogate key this way, in the same join).
    """
    right = daily_weather.select(
        F.col("airport_id").alias("weather_airport_id"), F.col("date").alias("_w_date"),
        *[F.col(m) for m in WEATHER_METRICS], *[F.col(e) for e in extra])
    cond = [F.col("Dep_Airport") == F.col("weather_airport_id"), F.col("FlightDate") == F.col("_w_date")]
    return flights.join(right, cond, "left").drop("_w_date")


def join_departure_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Left join departure-airport attributes; ``airports`` is unique per code."""
    right = airports.select(
        F.col("airport_id").alias("_a_id"),
        F.col("name").alias("dep_airport_name"), F.col("city").alias("dep_city"),
        F.col("state").alias("dep_state"), F.col("country").alias("dep_country"),
        F.col("latitude").alias("dep_latitude"), F.col("longitude").alias("dep_longitude"))
    return flights.join(right, F.col("Dep_Airport") == F.col("_a_id"), "left").drop("_a_id")


def add_delay_flag(df: DataFrame, threshold: float = 15.0, delay_col: str = "Dep_Delay",
                   flag_col: str = "is_delayed_15") -> DataFrame:
    """True when the (clipped) delay is at least ``threshold``; false when lower or unknown."""
    return df.withColumn(flag_col, F.coalesce(F.col(delay_col) >= F.lit(threshold), F.lit(False)))


ENRICHED_COLUMNS = STAGED_FLIGHT_COLUMNS + ("is_cancelled", "is_diverted", "date_id") + WEATHER_JOIN_COLUMNS \
    + AIRPORT_JOIN_COLUMNS + ("is_delayed_15",)


def enrich_flights(flagged: DataFrame, daily_weather: DataFrame, airports: DataFrame,
                   extra_weather: tuple[str, ...] = ()) -> DataFrame:
    """Date key, same-day weather, departure-airport attributes and the 15-minute delay flag."""
    out = (flagged.transform(add_date_key)
           .transform(lambda d: join_weather(d, daily_weather, extra_weather))
           .transform(lambda d: join_departure_airport(d, airports))
           .transform(add_delay_flag))
    return out.select(*ENRICHED_COLUMNS, *extra_weather)
