"""Parameterised Spark SQL over the warehouse tables.

Registers the warehouse tables (built from the feeds, or read from a loaded
warehouse) as temporary views under their table names, and runs SQL with
named parameters, which Spark binds as literals (no text splicing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import reports
from tarmac.plans.pipeline import warehouse_source

VIEWS = ("dim_date", "dim_airport", "dim_airline", "dim_weather", "fact_flights")

ROUTE_PUNCTUALITY = """
SELECT f.dep_airport_id, f.arr_airport_id, count(*) AS num_flights,
       avg(CAST(f.arr_delay_min AS DOUBLE)) AS avg_arr_delay, count_if(f.arr_delay_min >= :late_minutes) AS late_arrivals
FROM fact_flights f JOIN dim_date d ON d.date_id = f.flight_date_id
WHERE d.full_date BETWEEN :start_date AND :end_date AND f.arr_airport_id IS NOT NULL
  AND (:airport IS NULL OR f.dep_airport_id = :airport)
GROUP BY f.dep_airport_id, f.arr_airport_id"""


def register_warehouse_views(spark: SparkSession, feeds_dir: str, warehouse_dir: str | None = None) -> None:
    """Temporary views ``dim_date`` ... ``fact_flights`` over the warehouse of ``feeds_dir`` (or ``warehouse_dir``)."""
    src = warehouse_source(spark, feeds_dir, warehouse_dir)
    for name in VIEWS:
        getattr(src, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run ``text`` with named parameters (``:name`` markers) bound from ``args``."""
    return spark.sql(text, args=args or {})


def route_punctuality(spark: SparkSession, feeds_dir: str, start=None, end=None, airport: str | None = None,
                      late_minutes: int = 15, warehouse_dir: str | None = None) -> DataFrame:
    """Arrival punctuality of each route (one direction between two airports), by default over all days and airports."""
    if start is None or end is None:
        days = reports.date_bounds(spark, feeds_dir, warehouse_dir).first()
        start, end = start or days["min_date"], end or days["max_date"]
    register_warehouse_views(spark, feeds_dir, warehouse_dir)
    return run_sql(spark, ROUTE_PUNCTUALITY,
                   {"start_date": start, "end_date": end, "airport": airport, "late_minutes": late_minutes})
