"""Report queries over the star schema.

Each report takes the warehouse tables and its filter values and returns a
small DataFrame (one row per day, airport or airline).  Filters are applied
before the aggregation so they reach the scans; unset filters add no
predicate at all.  Dimension joins are plain equi-joins: Spark's adaptive
execution turns them into broadcast joins once it has measured the
dimension at run time, and keeps a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.marts import ratio

DateLike = str | _dt.date | None

RATE_LABELS = {"cxl_rate": "Cancellation Rate", "div_rate": "Diversion Rate"}
CORRELATION_FEATURES = ("avg_dep_delay", "delay_rate", "tavg", "prcp", "wspd")
RANKING_METRICS = {"dep_delay": "avg_dep_delay", "delay_rate": "delay_rate", "cxl_rate": "cxl_rate"}


def _as_date(v: DateLike) -> Column | None:
    if v is None:
        return None
    return F.lit(v if isinstance(v, _dt.date) else _dt.date.fromisoformat(str(v)))


def normalize_code(code: str | None) -> str | None:
    """Filter argument for an airport code: stripped and upper-cased; empty means unset."""
    if code is None:
        return None
    code = code.strip().upper()
    return code or None


def star(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows with their calendar day (inner join on the date key)."""
    d = dim_date.select(F.col("date_id").alias("_d_id"), "full_date")
    return fact.join(d, fact["flight_date_id"] == F.col("_d_id"), "inner").drop("_d_id")


def filter_slice(rows: DataFrame, start: DateLike = None, end: DateLike = None,
                 airport: str | None = None, airline: str | None = None,
                 date_col: str = "full_date") -> DataFrame:
    """Inclusive date range plus optional exact airport / airline equality; unset arguments add nothing."""
    s, e = _as_date(start), _as_date(end)
    if s is not None:
        rows = rows.where(F.col(date_col) >= s)
    if e is not None:
        rows = rows.where(F.col(date_col) <= e)
    if airport is not None:
        rows = rows.where(F.col("dep_airport_id") == F.lit(airport))
    if airline is not None:
        rows = rows.where(F.col("airline_id") == F.lit(airline))
    return rows


def _delay() -> Column:
    return F.col("dep_delay_min").cast("double")


def delay_overview(fact: DataFrame, dim_date: DataFrame, start: DateLike = None, end: DateLike = None,
                   airport: str | None = None, airline: str | None = None) -> DataFrame:
    """Per day: mean known delay, all flights, 15-minute delays and their rate."""
    rows = filter_slice(star(fact, dim_date), start, end, airport, airline)
    return (rows.groupBy(F.col("full_date").alias("date"))
            .agg(F.avg(_delay()).alias("avg_dep_delay"),
                 F.count(F.lit(1)).alias("num_flights"),
                 F.count_if(F.col("is_delayed_15")).alias("delayed_15"))
            .withColumn("delay_rate", ratio(F.col("delayed_15"), F.col("num_flights"))))


def delay_histogram(overview: DataFrame, bins: int = 40, value_col: str = "avg_dep_delay") -> DataFrame:
    """Equal-width histogram of the daily average delays.

    Minimum, maximum and count are one scalar subquery (a struct), attached
    once as a column; the bin table is a ``range`` of ``bins`` rows
    left-joined to the per-bin counts, so empty bins report 0.  With a single
    distinct value there is one bin; without values, none.
    """
    spark = overview.sparkSession
    vals = overview.where(F.col(value_col).isNotNull()).select(F.col(value_col).cast("double").alias("v"))
    stats = vals.select(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"),
                                 F.count(F.lit(1)).alias("n")).alias("s")).scalar()
    lo, hi, n = F.col("_s.lo"), F.col("_s.hi"), F.col("_s.n")
    width = (hi - lo) / F.lit(float(bins))
    spread = hi > lo
    bin_of = F.when(spread, F.greatest(F.lit(1), F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins)))).otherwise(F.lit(1))
    counts = vals.withColumn("_s", stats).groupBy(bin_of.cast("int").alias("_bin")) \
        .agg(F.count(F.lit(1)).alias("num_days"))
    table = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"), stats.alias("_s"))
             .where((n > 0) & (spread | (F.col("bin") == 1))))
    out = table.join(F.broadcast(counts), table["bin"] == counts["_bin"], "left")
    return out.select(
        "bin",
        F.when(spread, lo + (F.col("bin") - 1) * width).otherwise(lo).alias("bin_start"),
        F.when(spread, lo + F.col("bin") * width).otherwise(lo).alias("bin_end"),
        F.coalesce(F.col("num_days"), F.lit(0)).cast("long").alias("num_days"))


def _weather_rows(fact: DataFrame, dim_date: DataFrame, dim_weather: DataFrame, threshold: float) -> DataFrame:
    """Flights of known delay counted per day, airport and weather row, with that weather."""
    known = (fact.where(F.col("dep_delay_min").isNotNull()).groupBy("flight_date_id", "dep_airport_id", "weather_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(_delay()).alias("_delay"),
                  F.count_if(_delay() >= F.lit(threshold)).alias("_late")))
    w = dim_weather.select(F.col("weather_id").alias("_w_id"),
                           *[F.col(c).cast("double").alias(f"_w_{c}") for c in ("tavg", "prcp", "wspd")])
    return star(known, dim_date).join(w, F.col("weather_id") == F.col("_w_id"), "left")


def _weather_impact_aggs() -> list[Column]:
    def mean(measure: str) -> Column:
        value = F.col(f"_w_{measure}")
        return F.try_divide(F.sum(value * F.col("_n")), F.sum(F.when(value.isNotNull(), F.col("_n")))).alias(measure)

    return [(F.sum("_delay") / F.sum("_n")).alias("avg_dep_delay"), F.sum("_n").alias("num_flights"),
            F.sum("_late").alias("delayed_thr"), mean("tavg"), mean("prcp"), mean("wspd")]


def _weather_impact_filter(df: DataFrame, min_flights: int) -> DataFrame:
    df = df.withColumn("delay_rate", ratio(F.col("delayed_thr"), F.col("num_flights")))
    return df.where(F.col("num_flights") >= min_flights).na.drop(subset=list(CORRELATION_FEATURES))


def weather_impact(fact: DataFrame, dim_date: DataFrame, dim_weather: DataFrame, start: DateLike = None,
                   end: DateLike = None, airport: str | None = None, threshold: float = 15.0,
                   min_flights: int = 10) -> DataFrame:
    """Per day over flights of known delay: delay level, threshold rate, flight-weighted weather."""
    rows = filter_slice(_weather_rows(fact, dim_date, dim_weather, threshold), start, end, airport)
    agg = rows.groupBy(F.col("full_date").alias("date")).agg(*_weather_impact_aggs())
    return _weather_impact_filter(agg, min_flights)


def weather_impact_by_airport(fact: DataFrame, dim_date: DataFrame, dim_weather: DataFrame,
                              start: DateLike = None, end: DateLike = None, threshold: float = 15.0,
                              min_flights: int = 10) -> DataFrame:
    """:func:`weather_impact` for every departure airport in one aggregation."""
    rows = filter_slice(_weather_rows(fact, dim_date, dim_weather, threshold), start, end)
    agg = rows.groupBy(F.col("dep_airport_id").alias("airport_id"), F.col("full_date").alias("date")) \
        .agg(*_weather_impact_aggs())
    return _weather_impact_filter(agg, min_flights)


def _pearson(x: str, y: str) -> Column:
    cx, cy = F.col(x), F.col(y)
    if x == y:
        sd = F.stddev_pop(cx)
        return F.when((F.count(cx) >= 2) & (sd > 0), F.lit(1.0))
    r = F.try_divide(F.covar_pop(cx, cy), F.stddev_pop(cx) * F.stddev_pop(cy))
    ok = (F.count(F.lit(1)) >= 2) & (F.stddev_pop(cx) > 0) & (F.stddev_pop(cy) > 0)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _correlation_matrix(df: DataFrame, group_cols: list[str], features=CORRELATION_FEATURES) -> DataFrame:
    cells = [F.struct(F.lit(x).alias("feature_x"), F.lit(y).alias("feature_y"), _pearson(x, y).alias("corr"))
             for x in features for y in features]
    agg = df.groupBy(*group_cols).agg(F.array(*cells).alias("_cells"))
    return agg.select(*group_cols, F.inline("_cells"))


def weather_correlation(impact: DataFrame) -> DataFrame:
    """Pearson matrix (25 ordered pairs) over the weather-impact days; NULL for fewer than 2 days or no variance."""
    return _correlation_matrix(impact, [])


def weather_correlation_by_airport(impact_by_airport: DataFrame) -> DataFrame:
    """The correlation matrix per airport, in one grouped aggregation."""
    return _correlation_matrix(impact_by_airport, ["airport_id"])


def _disruption(fact: DataFrame, dim_date: DataFrame, start: DateLike, end: DateLike, key: str, min_flights: int,
                **one: str | None) -> DataFrame:
    # Counted per airport and airline first: both reports share this step when they meet in one plan.
    counts = (filter_slice(star(fact, dim_date), start, end).groupBy("dep_airport_id", "airline_id")
              .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("cancelled")).alias("_cancelled"),
                   F.count_if(F.col("diverted")).alias("_diverted")))
    return (filter_slice(counts, **one).groupBy(F.col(key).alias("category"))
            .agg(F.sum("_n").alias("num_flights"), F.sum("_cancelled").alias("num_cancelled"),
                 F.sum("_diverted").alias("num_diverted"))
            .where(F.col("num_flights") >= min_flights)
            .withColumn("cxl_rate", ratio(F.col("num_cancelled"), F.col("num_flights")))
            .withColumn("div_rate", ratio(F.col("num_diverted"), F.col("num_flights"))))


def disruption_by_airport(fact: DataFrame, dim_date: DataFrame, start: DateLike = None, end: DateLike = None,
                          airline: str | None = None, min_flights: int = 50) -> DataFrame:
    """Cancellations and diversions per departure airport (filtered by airline only)."""
    return _disruption(fact, dim_date, start, end, "dep_airport_id", min_flights, airline=airline)


def disruption_by_airline(fact: DataFrame, dim_date: DataFrame, start: DateLike = None, end: DateLike = None,
                          airport: str | None = None, min_flights: int = 50) -> DataFrame:
    """Cancellations and diversions per airline (filtered by airport only)."""
    return _disruption(fact, dim_date, start, end, "airline_id", min_flights, airport=airport)


def disruption_rates_long(by_airport: DataFrame, by_airline: DataFrame) -> DataFrame:
    """Both rates of both reports in long form: (level, category, metric label, rate)."""
    parts = []
    for level, df in (("airport", by_airport), ("airline", by_airline)):
        parts.append(df.select(
            F.lit(level).alias("level"), "category",
            F.inline(F.array(*[F.struct(F.lit(label).alias("metric"), F.col(col).alias("rate"))
                               for col, label in RATE_LABELS.items()]))))
    return parts[0].unionByName(parts[1])


def airline_performance(fact: DataFrame, dim_date: DataFrame, dim_airline: DataFrame, start: DateLike = None,
                        end: DateLike = None, min_flights: int = 200) -> DataFrame:
    """Per airline: flights, mean delay, 15-minute delays, cancellations and rates."""
    rows = filter_slice(star(fact, dim_date), start, end)
    a = dim_airline.select(F.col("airline_id").alias("_a_id"), "airline_name")
    counts = (rows.groupBy("airline_id")
              .agg(F.count(F.lit(1)).alias("num_flights"),
                   F.avg(_delay()).alias("avg_dep_delay"),
                   F.count_if(F.col("is_delayed_15")).alias("delayed_15"),
                   F.count_if(F.col("cancelled")).alias("num_cancelled"))
              .where(F.col("num_flights") >= min_flights))
    return (counts.join(a, F.col("airline_id") == F.col("_a_id"), "left")
            .select("airline_id", "airline_name", "num_flights", "avg_dep_delay", "delayed_15", "num_cancelled")
            .withColumn("delay_rate", ratio(F.col("delayed_15"), F.col("num_flights")))
            .withColumn("cxl_rate", ratio(F.col("num_cancelled"), F.col("num_flights"))))


def airline_ranking(performance: DataFrame, sort_by: str = "dep_delay") -> DataFrame:
    """Airlines ranked worst first by the chosen metric (unknown keys mean dep_delay); ties by airline id.

    The input has one row per airline, so the ranking window is small.
    """
    metric = RANKING_METRICS.get(sort_by, RANKING_METRICS["dep_delay"])
    w = Window.orderBy(F.col(metric).desc_nulls_last(), F.col("airline_id").asc())
    return performance.select(
        F.row_number().over(w).cast("int").alias("rank"), "airline_id",
        F.coalesce("airline_name", "airline_id").alias("airline_display"),
        F.col(metric).alias("metric_value"), "num_flights")


def date_bounds(dim_date: DataFrame) -> DataFrame:
    """Earliest and latest calendar day (NULLs when empty)."""
    return dim_date.agg(F.min("full_date").alias("min_date"), F.max("full_date").alias("max_date"))


def airport_options(dim_airport: DataFrame) -> DataFrame:
    """Airports as filter choices labelled "code – name", numbered by code."""
    w = Window.orderBy("airport_id")
    label = F.when(F.col("name").isNull(), F.col("airport_id")) \
        .otherwise(F.concat_ws(" – ", "airport_id", "name"))
    return dim_airport.select(F.row_number().over(w).cast("int").alias("position"),
                              F.col("airport_id").alias("value"), label.alias("label"))


def airline_options(dim_airline: DataFrame) -> DataFrame:
    """Airlines as filter choices labelled by name, numbered by id."""
    w = Window.orderBy("airline_id")
    return dim_airline.select(F.row_number().over(w).cast("int").alias("position"),
                              F.col("airline_id").alias("value"),
                              F.coalesce("airline_name", "airline_id").alias("label"))


def departure_labels(fact: DataFrame) -> DataFrame:
    """Distinct non-null departure slot labels exactly as stored, numbered in binary order."""
    labels = fact.where(F.col("dep_time_label").isNotNull()).select("dep_time_label").distinct()
    w = Window.orderBy("dep_time_label")
    return labels.select(F.row_number().over(w).cast("int").alias("position"), "dep_time_label")


CAUSE_COLUMNS = {
    "carrier": "carrier_delay_min",
    "weather": "weather_delay_min",
    "nas": "nas_delay_min",
    "security": "security_delay_min",
    "late_aircraft": "late_aircraft_delay_min",
}


def delay_causes_by_airline(fact: DataFrame, dim_date: DataFrame, start: DateLike = None, end: DateLike = None,
                            airport: str | None = None) -> DataFrame:
    """Arrival-delay minutes by cause per airline, with each cause's share of the airline's cause minutes.

    One row per (airline_id, cause): ``flights_with_cause`` counts flights
    with a positive value for the cause, ``cause_minutes`` sums the minutes,
    ``share`` divides them by the airline's minutes over all five causes
    (NULL when the airline has none).  One grouped aggregation per airline,
    then an in-row unpivot; no second pass over the fact.
    """
    rows = filter_slice(star(fact, dim_date), start, end, airport)
    aggs = []
    for cause, col in CAUSE_COLUMNS.items():
        v = F.col(col).cast("double")
        aggs += [F.count_if(v > 0).alias(f"n_{cause}"), F.coalesce(F.sum(v), F.lit(0.0)).alias(f"m_{cause}")]
    per_airline = rows.groupBy("airline_id").agg(*aggs)
    total = sum((F.col(f"m_{c}") for c in CAUSE_COLUMNS), F.lit(0.0))
    cells = [F.struct(F.lit(c).alias("cause"), F.col(f"n_{c}").cast("long").alias("flights_with_cause"),
                      F.col(f"m_{c}").alias("cause_minutes"),
                      F.try_divide(F.col(f"m_{c}"), total).alias("share")) for c in CAUSE_COLUMNS]
    return per_airline.select("airline_id", F.inline(F.array(*cells)))
