"""How late single departures are, and how lateness carries over to an aircraft's next departure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERCENTILES = (50, 90, 95, 99)


def delay_percentiles(fact: DataFrame) -> DataFrame:
    """Per airport: flights of known delay, recorded delays at several percentiles, and the largest delay.

    A percentile is the smallest recorded delay that at least so many percent
    of the airport's flights do not exceed.  Flights are first counted per
    distinct delay, so only these counts are sorted, however many flights an
    airport has.
    """
    counts = (fact.where(F.col("dep_delay_min").isNotNull()).groupBy(F.col("dep_airport_id").alias("airport_id"), "dep_delay_min")
              .agg(F.count(F.lit(1)).alias("n")))
    airport = Window.partitionBy("airport_id")
    ranked = counts.withColumns({"total": F.sum("n").over(airport), "up_to": F.sum("n").over(airport.orderBy("dep_delay_min"))})
    reached = {p: F.min(F.when(F.col("up_to") * 100 >= F.col("total") * p, F.col("dep_delay_min"))) for p in PERCENTILES}
    return ranked.groupBy("airport_id").agg(
        F.sum("n").alias("num_flights"), *[delay.cast("double").alias(f"p{p}") for p, delay in reached.items()],
        F.max("dep_delay_min").cast("double").alias("max_delay"))


def scheduled_minute() -> Column:
    """Minute of the day a flight was due to leave: clock time less delay; NULL when either is missing or no clock time."""
    clock, delay = F.col("DepTime"), F.col("Dep_Delay")
    minutes = F.floor(clock / 100) * 60 + clock % 100
    return F.when(clock.between(0, 2400) & (clock % 100 < 60), F.pmod(minutes - delay, F.lit(1440)))


def delay_propagation(flights: DataFrame, late_minutes: float = 15.0) -> DataFrame:
    """Per airline: how many flights left late after a late or an on-time departure of the same aircraft that day.

    ``flights`` are cleaned flights whose early departures still have negative
    delays.  A flight's predecessors are all flights of its aircraft at the
    latest scheduled minute before its own; if any of them was late, it
    follows a late one.  Flights are first counted per aircraft, day and
    minute, so the ordered steps see at most one row for each minute.
    """
    known = flights.where("Tail_Number is not null").select(
        "Tail_Number", "FlightDate", "Airline", scheduled_minute().alias("minute"), (F.col("Dep_Delay") >= late_minutes).alias("late"))
    counts = known.where("minute is not null").groupBy("Tail_Number", "FlightDate", "minute", "Airline").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("late").alias("n_late"))
    minutes = counts.groupBy("Tail_Number", "FlightDate", "minute").agg(
        (F.sum("n_late") > 0).alias("any_late"), F.collect_list(F.struct("Airline", "n", "n_late")).alias("airlines"))
    before = F.lag("any_late").over(Window.partitionBy("Tail_Number", "FlightDate").orderBy("minute"))
    followed = minutes.withColumn("after", before).where("after is not null").select("after", F.inline("airlines"))

    def total(column: str, after: Column) -> Column:
        return F.sum(F.when(after, F.col(column)).otherwise(0))

    late, on_time = F.col("after"), ~F.col("after")
    return followed.groupBy("Airline").agg(
        total("n", late).alias("after_late"), total("n_late", late).alias("late_after_late"),
        total("n", on_time).alias("after_on_time"), total("n_late", on_time).alias("late_after_on_time"))


def airline_vs_peers(fact: DataFrame) -> DataFrame:
    """Per airline: its delays beside those of other airlines that left the same airport on the same day in the same slot.

    Every flight weighs the same, however many peers it has; flights without
    peers are left out.  Flights are first counted per day, airport, slot and
    airline, so a slot's window holds one row for each airline.
    """
    slot = ("flight_date_id", "dep_airport_id", "dep_time_label")
    own = (fact.na.drop(subset=["dep_delay_min", "dep_time_label", "airline_id"]).groupBy(*slot, "airline_id")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_delayed_15").alias("late"),
                F.sum(F.col("dep_delay_min").cast("double")).alias("delay")))
    everyone = Window.partitionBy(*slot)
    peers = own.withColumns({f"peer_{c}": F.sum(c).over(everyone) - F.col(c) for c in ("n", "late", "delay")}).where("peer_n > 0")
    flights = F.sum("n")
    return peers.groupBy("airline_id").agg(
        flights.alias("num_flights"), F.sum("late").alias("delayed_15"),
        F.sum(F.col("n") * F.col("peer_late") / F.col("peer_n")).alias("expected_delayed_15"),
        (F.sum("delay") / flights).alias("avg_dep_delay"),
        (F.sum(F.col("n") * F.col("peer_delay") / F.col("peer_n")) / flights).alias("avg_peer_delay"))
