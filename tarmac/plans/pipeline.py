"""The flight pipeline as one lazy object.

:class:`FlightWarehouse` reads the four feeds of a folder and exposes every
stage (staged tables, enriched flights, marts, dimensions, fact) as a lazily
built DataFrame.  Nothing runs until a caller triggers an action, and each
caller's plan contains only the stages it uses, so Catalyst prunes columns and
pushes filters through the whole chain down to the feed scans.

Stages are memoised per object: asking twice for a stage returns the same
DataFrame, which lets Spark reuse shuffles inside one query plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import marts, staging, warehouse
from tarmac.sources.feeds import read_feed, spread_small_scan
from tarmac.sources.workdir import materialize_table


class FlightWarehouse:
    """Lazy stages of the flight pipeline over the feeds in ``feeds_dir``.

    ``buckets`` fixes the number of buckets used to number surrogate keys
    (see :mod:`tarmac.operators.numbering`); by default it is constant.
    """

    def __init__(self, spark: SparkSession, feeds_dir: str, buckets: int | None = None):
        self.spark = spark
        self.feeds_dir = feeds_dir
        self.buckets = buckets

    # ------------------------------------------------------------------ raw feeds
    @cached_property
    def flight_feed(self) -> DataFrame:
        """The flight feed as stored (conformed later by the cleaning step), spread over the cores."""
        return spread_small_scan(
            read_feed(self.spark, self.feeds_dir, "flight_feed", staging.FLIGHT_KEYS, keep_source_columns=True))

    @cached_property
    def cancel_feed(self) -> DataFrame:
        return read_feed(self.spark, self.feeds_dir, "cancel_feed", staging.CANCEL_KEYS, keep_source_columns=True)

    @cached_property
    def weather_feed(self) -> DataFrame:
        return read_feed(self.spark, self.feeds_dir, "weather_feed", keep_source_columns=True)

    @cached_property
    def airport_feed(self) -> DataFrame:
        return read_feed(self.spark, self.feeds_dir, "airport_feed", keep_source_columns=True)

    # ------------------------------------------------------------------ staged tables
    @cached_property
    def complete_flights(self) -> DataFrame:
        """Parsed flight rows before repeats are removed: enough for days, names and keys, and without a shuffle."""
        return staging.complete_flights(self.flight_feed)

    @cached_property
    def flights(self) -> DataFrame:
        """Staged flights (cleaned, deduplicated, clipped)."""
        return staging.clean_flights(self.flight_feed)

    @cached_property
    def cancellations(self) -> DataFrame:
        """Kept cancellation rows: complete keys, first row per key."""
        return staging.clean_cancellations(self.cancel_feed)

    @cached_property
    def cancellation_flags(self) -> DataFrame:
        return staging.decode_flags(self.cancellations)

    @cached_property
    def flagged_flights(self) -> DataFrame:
        """Staged flights with ``is_cancelled`` / ``is_diverted``."""
        return staging.attach_cancellations(self.flights, self.cancellation_flags)

    @cached_property
    def airports(self) -> DataFrame:
        return staging.clean_airports(self.airport_feed)

    @cached_property
    def weather(self) -> DataFrame:
        """Daily weather per airport."""
        return staging.clean_weather(self.weather_feed)

    @cached_property
    def enriched_flights(self) -> DataFrame:
        return staging.enrich_flights(self.flagged_flights, self.weather, self.airports)

    # ------------------------------------------------------------------ marts
    @cached_property
    def delays_daily(self) -> DataFrame:
        return marts.delays_daily(staging.add_date_key(self.flights))

    @cached_property
    def cancellations_daily(self) -> DataFrame:
        return marts.cancellations_daily(staging.add_date_key(self.flagged_flights))

    # ------------------------------------------------------------------ warehouse
    @cached_property
    def weather_keyed(self) -> DataFrame:
        return warehouse.keyed_weather(self.weather, self.buckets)

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.dim_date(self.complete_flights)

    @cached_property
    def dim_airport(self) -> DataFrame:
        return warehouse.dim_airport(self.airports)

    @cached_property
    def dim_airline(self) -> DataFrame:
        return warehouse.dim_airline(self.complete_flights)

    @cached_property
    def dim_weather(self) -> DataFrame:
        return warehouse.dim_weather(self.weather_keyed)

    @cached_property
    def fact_values(self) -> DataFrame:
        """Fact rows before numbering and casting (weather key resolved in the enrichment join)."""
        keyed = staging.enrich_flights(self.flagged_flights, self.weather_keyed, self.airports,
                                       extra_weather=("weather_id",))
        return warehouse.fact_values(keyed)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Fact rows with warehouse types but without the surrogate key: what the reports read."""
        return self.fact_values.withColumns(
            {c: F.col(c).cast("decimal(6,2)") for c in warehouse.FACT_DELAY_SOURCES})

    @cached_property
    def fact_flights(self) -> DataFrame:
        return warehouse.fact_flights(self.fact_values, self.buckets)

    def store_values(self) -> None:
        """Clean and join the feeds once: later stages read the results from the session's checkpoint folder.

        For jobs that read the fact in several steps.  The calendar, the airlines and the numbered fact then
        come from the same stored values, and a lost executor does not force a rerun from the feeds.
        """
        self.airports = materialize_table(self.airports)
        self.weather_keyed = materialize_table(self.weather_keyed)
        self.cancellation_flags = materialize_table(self.cancellation_flags)
        self.fact_values = materialize_table(self.fact_values)
        self.complete_flights = warehouse.days_and_airlines(self.fact_values)

    def tables(self) -> dict[str, DataFrame]:
        """The five warehouse tables."""
        return {"dim_date": self.dim_date, "dim_airport": self.dim_airport, "dim_airline": self.dim_airline,
                "dim_weather": self.dim_weather, "fact_flights": self.fact_flights}


def warehouse_source(spark: SparkSession, feeds_dir: str, warehouse_dir: str | None = None):
    """The tables a report reads: the stored warehouse when ``warehouse_dir`` is given, else built from the feeds."""
    if warehouse_dir:
        from tarmac.plans.stored import StoredWarehouse

        return StoredWarehouse(spark, warehouse_dir)
    return FlightWarehouse(spark, feeds_dir)
