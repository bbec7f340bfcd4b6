"""Daily marts over enriched flights.

Both are single group-bys: Spark computes partial aggregates on the map
side, so a hub airport or a busy day costs one small partial row per task
before the shuffle, never a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.feeds import MissingColumnError


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Fail early when an input lacks a column the step needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")


def ratio(num, den):
    """num / den as double; NULL when the denominator is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def delays_daily(flights: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Per (date_id, FlightDate, Dep_Airport, Airline): flights, mean delay, delays of 15+ minutes and their rate.

    ``total_flights`` counts rows with an unknown delay too.
    """
    require_columns(flights, ["date_id", "FlightDate", "Dep_Airport", "Airline", "Dep_Delay"], "delay mart input")
    return (flights.groupBy("date_id", "FlightDate", "Dep_Airport", "Airline")
            .agg(F.count(F.lit(1)).alias("total_flights"),
                 F.avg("Dep_Delay").alias("avg_dep_delay_min"),
                 F.count_if(F.col("Dep_Delay") >= threshold).alias("delayed_15_count"))
            .withColumn("delayed_15_rate", ratio(F.col("delayed_15_count"), F.col("total_flights"))))


def cancellations_daily(flights: DataFrame) -> DataFrame:
    """Per (date_id, FlightDate, Dep_Airport): flights, cancellations, diversions and their rates."""
    require_columns(flights, ["date_id", "FlightDate", "Dep_Airport", "is_cancelled", "is_diverted"],
                    "cancellation mart input")
    return (flights.groupBy("date_id", "FlightDate", "Dep_Airport")
            .agg(F.count(F.lit(1)).alias("total_flights"),
                 F.count_if(F.coalesce(F.col("is_cancelled"), F.lit(False))).alias("cancelled_count"),
                 F.count_if(F.coalesce(F.col("is_diverted"), F.lit(False))).alias("diverted_count"))
            .withColumn("cancelled_rate", ratio(F.col("cancelled_count"), F.col("total_flights")))
            .withColumn("diverted_rate", ratio(F.col("diverted_count"), F.col("total_flights"))))


def delays_daily_history(flights: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Every past state of the daily delay mart, with the days from and to which it was current.

    A flight counts from the UTC day of its ``received_at`` onwards (one
    without it counts from the start, where ``valid_from`` is NULL).  Flights
    are first added up per group and day received; the running totals then
    have one row for each day on which a group changed.
    """
    group = ("FlightDate", "Dep_Airport", "Airline")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    received = flights.groupBy(*group, day.alias("valid_from")).agg(
        F.count(F.lit(1)).alias("n"), F.count("Dep_Delay").alias("known"), F.sum("Dep_Delay").alias("delay"),
        F.count_if(F.col("Dep_Delay") >= threshold).alias("late"))
    days = Window.partitionBy(*group).orderBy("valid_from")
    total = {c: F.sum(c).over(days) for c in ("n", "known", "delay", "late")}
    return received.select(
        *group, "valid_from", F.date_sub(F.lead("valid_from").over(days), 1).alias("valid_to"), total["n"].alias("total_flights"),
        F.try_divide(total["delay"], total["known"]).alias("avg_dep_delay_min"), total["late"].alias("delayed_15_count"),
        ratio(total["late"], total["n"]).alias("delayed_15_rate"))
