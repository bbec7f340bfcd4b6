"""Delay-spike jobs over the star schema built from a feeds folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import anomaly as A
from tarmac.plans.pipeline import warehouse_source


def airport_daily_delay(spark: SparkSession, feeds_dir: str, airport=None, start=None, end=None,
                        extra_history_days: int = 30, warehouse_dir: str | None = None) -> DataFrame:
    """Daily mean known delay per departure airport, with history before the start."""
    p = warehouse_source(spark, feeds_dir, warehouse_dir)
    return A.airport_daily_delay(p.fact_rows, p.dim_date, airport, start, end, extra_history_days)


def rolling_stats(spark: SparkSession, feeds_dir: str, window: int = 30, min_periods: int = 10, warehouse_dir: str | None = None) -> DataFrame:
    """Trailing mean and population deviation of each airport's daily delay."""
    return A.rolling_stats(airport_daily_delay(spark, feeds_dir, warehouse_dir=warehouse_dir), window, min_periods)


def rolling_zscore(spark: SparkSession, feeds_dir: str, window: int = 30, min_periods: int = 10, warehouse_dir: str | None = None) -> DataFrame:
    """Daily delay scored against its trailing baseline."""
    return A.rolling_zscore(rolling_stats(spark, feeds_dir, window, min_periods, warehouse_dir=warehouse_dir))


def detect_anomalies(spark: SparkSession, feeds_dir: str, airport=None, start=None, end=None,
                     threshold: float = 3.0, window: int = 30, min_periods: int = 10,
                     min_flights_per_day: int = 20, warehouse_dir: str | None = None) -> DataFrame:
    """Spike detection for one airport (default: the busiest)."""
    p = warehouse_source(spark, feeds_dir, warehouse_dir)
    return A.detect_anomalies(p.fact_rows, p.dim_date, airport, start, end, threshold, window, min_periods,
                              min_flights_per_day)


def anomaly_days(spark: SparkSession, feeds_dir: str, warehouse_dir: str | None = None, **params) -> DataFrame:
    """Flagged spike days of one airport."""
    return A.anomaly_days(detect_anomalies(spark, feeds_dir, **params, warehouse_dir=warehouse_dir))


def anomaly_preview(spark: SparkSession, feeds_dir: str, limit: int = 20, warehouse_dir: str | None = None, **params) -> DataFrame:
    """First flagged days with the total count."""
    return A.anomaly_preview(anomaly_days(spark, feeds_dir, **params, warehouse_dir=warehouse_dir), limit)


def all_airport_anomalies(spark: SparkSession, feeds_dir: str, start=None, end=None, threshold: float = 3.0,
                          window: int = 30, min_periods: int = 10, min_flights_per_day: int = 20, warehouse_dir: str | None = None) -> DataFrame:
    """Spike detection for every departure airport."""
    p = warehouse_source(spark, feeds_dir, warehouse_dir)
    return A.all_airport_anomalies(p.fact_rows, p.dim_date, start, end, threshold, window, min_periods,
                                   min_flights_per_day)
