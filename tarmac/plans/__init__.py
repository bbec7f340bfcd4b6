"""End-to-end jobs: each takes ``(spark, feeds_dir)`` plus its parameters and returns a DataFrame."""

from tarmac.plans.pipeline import FlightWarehouse

__all__ = ["FlightWarehouse"]
