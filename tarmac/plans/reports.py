"""Report jobs over the star schema built from a feeds folder.

Reports read the fact without its surrogate key (``FlightWarehouse.fact_rows``):
they never use ``flight_id``, and skipping the numbering saves a pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import round_half_away
from tarmac.operators import punctuality, staging
from tarmac.operators import reports as R
from tarmac.plans.pipeline import FlightWarehouse, warehouse_source


def delay_overview(spark: SparkSession, feeds_dir: str, start=None, end=None, airport=None,
                   airline=None, warehouse_dir: str | None = None) -> DataFrame:
    """Daily punctuality report."""
    p = warehouse_source(spark, feeds_dir, warehouse_dir)
    return R.delay_overview(p.fact_rows, p.dim_date, start, end, airport, airline)


def delay_histogram(spark: SparkSession, feeds_dir: str, start=None, end=None, airport=None,
                    airline=None, bins: int = 40, warehouse_dir: str | None = None) -> DataFrame:
    """Histogram of the daily average delays."""
    return R.delay_histogram(delay_overview(spark, feeds_dir, start, end, airport, airline, warehouse_dir=warehouse_dir), bins)


def weather_impact(spark: SparkSession, feeds_dir: str, start=None, end=None, airport=None,
                   threshold: float = 15.0, warehouse_dir: str | None = None) -> DataFrame:
    """Daily delay level and weather for days with enough flights."""
    p = warehouse_source(spark, feeds_dir, warehouse_dir)
    return R.weather_impact(p.fact_rows, p.dim_date, p.dim_weather, start, end, airport, threshold)


def weather_correlation(spark: SparkSession, feeds_dir: str, start=None, end=None, airport=None,
                        threshold: float = 15.0, warehouse_dir: str | None = None) -> DataFrame:
    """Pearson matrix over the weather-impact days."""
    return R.weather_correlation(weather_impact(spark, feeds_dir, start, end, airport, threshold, warehouse_dir=warehouse_dir))


def weather_impact_by_airport(spark: SparkSession, feeds_dir: str, start=None, end=None,
                              threshold: float = 15.0, warehouse_dir: str | None = None) -> DataFrame:
    """Weather impact per departure airport and day."""
    p = warehouse_source(spark, feeds_dir, warehouse_dir)
    return R.weather_impact_by_airport(p.fact_rows, p.dim_date, p.dim_weather, start, end, threshold)


def weather_correlation_by_airport(spark: SparkSession, feeds_dir: str, start=None, end=None,
                                   threshold: float = 15.0, warehouse_dir: str | None = None) -> DataFrame:
    """Correlation matrix per departure airport."""
    return R.weather_correlation_by_airport(weather_impact_by_airport(spark, feeds_dir, start, end, threshold, warehouse_dir=warehouse_dir))


def disruption_by_airport(spark: SparkSession, feeds_dir: str, start=None, end=None, airline=None, warehouse_dir: str | None = None) -> DataFrame:
    """Cancellation and diversion rates per departure airport."""
    p = warehouse_source(spark, feeds_dir, warehouse_dir)
    return R.disruption_by_airport(p.fact_rows, p.dim_date, start, end, airline)


def disruption_by_airline(spark: SparkSession, feeds_dir: str, start=None, end=None, airport=None, warehouse_dir: str | None = None) -> DataFrame:
    """Cancellation and diversion rates per airline."""
    p = warehouse_source(spark, feeds_dir, warehouse_dir)
    return R.disruption_by_airline(p.fact_rows, p.dim_date, start, end, airport)


def disruption_rates_long(spark: SparkSession, feeds_dir: str, start=None, end=None, airport=None,
                          airline=None, warehouse_dir: str | None = None) -> DataFrame:
    """Both disruption reports in long form."""
    p = warehouse_source(spark, feeds_dir, warehouse_dir)
    return R.disruption_rates_long(R.disruption_by_airport(p.fact_rows, p.dim_date, start, end, airline),
                                   R.disruption_by_airline(p.fact_rows, p.dim_date, start, end, airport))


def airline_performance(spark: SparkSession, feeds_dir: str, start=None, end=None, warehouse_dir: str | None = None) -> DataFrame:
    """Per-airline punctuality and cancellation summary."""
    p = warehouse_source(spark, feeds_dir, warehouse_dir)
    return R.airline_performance(p.fact_rows, p.dim_date, p.dim_airline, start, end)


def airline_ranking(spark: SparkSession, feeds_dir: str, start=None, end=None, sort_by: str = "dep_delay", warehouse_dir: str | None = None) -> DataFrame:
    """Airlines ranked worst first by a metric."""
    return R.airline_ranking(airline_performance(spark, feeds_dir, start, end, warehouse_dir=warehouse_dir), sort_by)


def date_bounds(spark: SparkSession, feeds_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """First and last warehouse day."""
    return R.date_bounds(warehouse_source(spark, feeds_dir, warehouse_dir).dim_date)


def airport_options(spark: SparkSession, feeds_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Airport filter choices."""
    return R.airport_options(warehouse_source(spark, feeds_dir, warehouse_dir).dim_airport)


def airline_options(spark: SparkSession, feeds_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Airline filter choices."""
    return R.airline_options(warehouse_source(spark, feeds_dir, warehouse_dir).dim_airline)


def departure_labels(spark: SparkSession, feeds_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Distinct departure slot labels of the fact."""
    return R.departure_labels(warehouse_source(spark, feeds_dir, warehouse_dir).fact_rows)


def delay_causes_by_airline(spark: SparkSession, feeds_dir: str, start=None, end=None, airport=None,
                            warehouse_dir: str | None = None) -> DataFrame:
    """Arrival-delay minutes by cause per airline with their shares."""
    p = warehouse_source(spark, feeds_dir, warehouse_dir)
    return R.delay_causes_by_airline(p.fact_rows, p.dim_date, start, end, airport)


def delay_percentiles(spark: SparkSession, feeds_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Median and high percentiles of single departure delays per airport."""
    if warehouse_dir:
        return punctuality.delay_percentiles(warehouse_source(spark, feeds_dir, warehouse_dir).fact_flights)
    # The staged flights hold all that is needed, so nothing is joined to them.
    return punctuality.delay_percentiles(FlightWarehouse(spark, feeds_dir).flights.select(
        F.col("Dep_Airport").alias("dep_airport_id"), round_half_away("Dep_Delay", 2).cast("decimal(6,2)").alias("dep_delay_min")))


def delay_propagation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How often each airline's flights leave late after a late or an on-time departure of the same aircraft."""
    return punctuality.delay_propagation(staging.drop_repeats(FlightWarehouse(spark, feeds_dir).complete_flights))


def unlisted_cancellations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Reported cancellations and diversions whose flight the main feed does not list."""
    p = FlightWarehouse(spark, feeds_dir)
    reported = staging.decode_flags(p.cancellations, carry=("feed_line",))
    flights = p.complete_flights.select(*staging.CANCEL_KEYS).distinct()
    return reported.join(flights, list(staging.CANCEL_KEYS), "left_anti").select(
        "feed_line", "FlightDate", "Airline", "Dep_Airport", "Tail_Number", "is_cancelled", "is_diverted")


def airline_vs_peers(spark: SparkSession, feeds_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Each airline's delays beside those of the airlines it shared an airport, day and time slot with."""
    if warehouse_dir:
        return punctuality.airline_vs_peers(warehouse_source(spark, feeds_dir, warehouse_dir).fact_flights)
    # The staged flights hold all that is needed, so nothing is joined to them.
    flights = FlightWarehouse(spark, feeds_dir).flights.transform(staging.add_delay_flag)
    return punctuality.airline_vs_peers(flights.select(
        F.col("FlightDate").alias("flight_date_id"), F.col("Dep_Airport").alias("dep_airport_id"),
        F.col("Airline").alias("airline_id"), F.col("DepTime_label").alias("dep_time_label"),
        round_half_away("Dep_Delay", 2).cast("decimal(6,2)").alias("dep_delay_min"), "is_delayed_15"))
