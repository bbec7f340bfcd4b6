"""Star schema: calendar, airport, airline and weather dimensions and the flight fact.

The builders return the tables in two steps: ``*_values`` gives the rows with
rounded measures but before any cast (so bound checks can see values that
would not fit), and the table functions cast to the warehouse types.
Surrogate keys are dense (1..n), restart at 1 on every build, and are
assigned by :func:`tarmac.operators.numbering.number_rows`, which is
deterministic and never funnels rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import date_key, round_half_away
from tarmac.operators.numbering import DEFAULT_BUCKETS, hash_bucket, number_rows

DIM_DATE_COLUMNS = ("date_id", "full_date", "year", "month", "day", "day_of_week", "day_name",
                    "week_of_year", "is_weekend")

# Warehouse column types (text lengths are checked separately, Spark strings are unbounded).
DIM_AIRPORT_TYPES = {"latitude": "decimal(9,6)", "longitude": "decimal(9,6)"}
DIM_WEATHER_TYPES = {"tavg": "decimal(5,2)", "prcp": "decimal(6,2)", "wspd": "decimal(5,2)"}
FACT_DELAY_SOURCES = {
    "dep_delay_min": "Dep_Delay",
    "arr_delay_min": "Arr_Delay",
    "carrier_delay_min": "Delay_Carrier",
    "weather_delay_min": "Delay_Weather",
    "nas_delay_min": "Delay_NAS",
    "security_delay_min": "Delay_Security",
    "late_aircraft_delay_min": "Delay_LastAircraft",
}
FACT_COLUMNS = ("flight_id", "flight_date_id", "dep_airport_id", "arr_airport_id", "airline_id", "weather_id",
                "tail_number", "dep_time_label", "dep_delay_min", "arr_delay_min", "cancelled", "diverted",
                "is_delayed_15", "carrier_delay_min", "weather_delay_min", "nas_delay_min",
                "security_delay_min", "late_aircraft_delay_min")


def calendar_columns(day) -> list:
    """Calendar attributes of a date column (Monday = 1, ISO week, English short day name)."""
    dow = (F.weekday(day) + 1).cast("int")
    return [
        date_key(day).alias("date_id"), day.alias("full_date"),
        F.year(day).cast("int").alias("year"), F.month(day).cast("int").alias("month"),
        F.dayofmonth(day).cast("int").alias("day"), dow.alias("day_of_week"),
        F.date_format(day, "EEE").alias("day_name"), F.weekofyear(day).cast("int").alias("week_of_year"),
        (dow >= 6).alias("is_weekend"),
    ]


def dim_date(flights: DataFrame, date_col: str = "FlightDate") -> DataFrame:
    """Gap-free calendar from the first to the last flight day; fails when no flight has a valid date.

    The bounds are one aggregate row; the calendar is generated from it with
    ``sequence``/``explode``, so its size is the day span, not the flight count.
    """
    bounds = flights.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    lo = F.when(F.col("lo").isNull(), F.raise_error(F.lit("dim_date: no flight has a valid date"))) \
        .otherwise(F.col("lo"))
    days = bounds.select(F.explode(F.sequence(lo, F.col("hi"))).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


def dim_airport_values(airports: DataFrame) -> DataFrame:
    """Staged airports with coordinates rounded half away from zero to six places (not yet cast)."""
    return airports.select("airport_id", "name", "city", "state", "country",
                           round_half_away("latitude", 6).alias("latitude"), round_half_away("longitude", 6).alias("longitude"))


def dim_airport(airports: DataFrame) -> DataFrame:
    """Airport dimension with warehouse types."""
    v = dim_airport_values(airports)
    return v.withColumns({c: F.col(c).cast(t) for c, t in DIM_AIRPORT_TYPES.items()})


def dim_airline(flights: DataFrame) -> DataFrame:
    """Distinct carrier names (case kept); id and name are the same text."""
    return flights.select(F.col("Airline").alias("airline_id")).distinct() \
        .select("airline_id", F.col("airline_id").alias("airline_name"))


def keyed_weather(daily_weather: DataFrame, buckets: int | None = None) -> DataFrame:
    """Daily weather rows with a dense surrogate ``weather_id`` (1..n, ordered within hash buckets by key)."""
    buckets = buckets or DEFAULT_BUCKETS
    return number_rows(daily_weather, "weather_id", hash_bucket(["airport_id", "date"], buckets),
                       ["airport_id", "date"], max_buckets=buckets)


def dim_weather_values(weather_with_id: DataFrame) -> DataFrame:
    """Weather dimension rows with measures rounded to two places (not yet cast)."""
    return weather_with_id.select(
        F.col("weather_id").cast("long").alias("weather_id"), "airport_id",
        date_key("date").alias("date_id"),
        *[round_half_away(c, 2).alias(c) for c in DIM_WEATHER_TYPES])


def dim_weather(weather_with_id: DataFrame) -> DataFrame:
    """Weather dimension with warehouse types."""
    v = dim_weather_values(weather_with_id)
    return v.withColumns({c: F.col(c).cast(t) for c, t in DIM_WEATHER_TYPES.items()})


def fact_values(enriched_keyed: DataFrame) -> DataFrame:
    """Fact rows before numbering and casting: renamed columns, measures rounded to two places, flags non-null."""
    return enriched_keyed.select(
        F.col("date_id").alias("flight_date_id"),
        F.col("Dep_Airport").alias("dep_airport_id"),
        F.col("Arr_Airport").alias("arr_airport_id"),
        F.col("Airline").alias("airline_id"),
        F.col("weather_id").cast("long").alias("weather_id"),
        F.col("Tail_Number").alias("tail_number"),
        F.col("DepTime_label").alias("dep_time_label"),
        round_half_away("Dep_Delay", 2).alias("dep_delay_min"),
        round_half_away("Arr_Delay", 2).alias("arr_delay_min"),
        F.coalesce(F.col("is_cancelled"), F.lit(False)).alias("cancelled"),
        F.coalesce(F.col("is_diverted"), F.lit(False)).alias("diverted"),
        F.coalesce(F.col("is_delayed_15"), F.lit(False)).alias("is_delayed_15"),
        *[round_half_away(src, 2).alias(dst) for dst, src in FACT_DELAY_SOURCES.items() if dst not in
          ("dep_delay_min", "arr_delay_min")],
    )


def days_and_airlines(values: DataFrame) -> DataFrame:
    """Flight day and airline of each fact row, which the calendar and the airline dimension are built from."""
    day = F.col("flight_date_id")
    return values.select(
        F.make_date((day / 10000).cast("int"), (day / 100).cast("int") % 100, day % 100).alias("FlightDate"),
        F.col("airline_id").alias("Airline"))


def fact_flights(values: DataFrame, buckets: int | None = None) -> DataFrame:
    """Flight fact with dense ``flight_id`` and decimal measures.

    Rows are spread over ``buckets`` by a hash of all their columns, so even a key holding a third
    of all flights is numbered by many tasks.
    """
    buckets = buckets or DEFAULT_BUCKETS
    cols = list(values.columns)
    numbered = number_rows(values, "flight_id", hash_bucket(cols, buckets), cols, max_buckets=buckets)
    typed = numbered.withColumns({c: F.col(c).cast("decimal(6,2)") for c in FACT_DELAY_SOURCES})
    return typed.select(*FACT_COLUMNS)
