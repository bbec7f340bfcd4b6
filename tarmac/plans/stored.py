"""Reading a loaded warehouse instead of rebuilding it from the feeds.

:func:`tarmac.plans.warehouse.load_warehouse` writes the five tables, the
fact partitioned by ``flight_date_id``.  :class:`StoredWarehouse` exposes
them under the same names as :class:`tarmac.plans.pipeline.FlightWarehouse`,
so every report and spike job can run against storage: a date filter on the
calendar then prunes fact partitions through dynamic partition pruning, and
airport or airline filters are pushed into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class StoredWarehouse:
    """The tables under ``warehouse_dir`` as written by the checked load."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.spark = spark
        self.warehouse_dir = warehouse_dir

    def _table(self, name: str) -> DataFrame:
        from tarmac.plans.warehouse import read_stored

        return read_stored(self.spark, self.warehouse_dir, name)

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._table("dim_date")

    @cached_property
    def dim_airport(self) -> DataFrame:
        return self._table("dim_airport")

    @cached_property
    def dim_airline(self) -> DataFrame:
        return self._table("dim_airline")

    @cached_property
    def dim_weather(self) -> DataFrame:
        return self._table("dim_weather")

    @cached_property
    def fact_flights(self) -> DataFrame:
        from tarmac.operators.warehouse import FACT_COLUMNS

        return self._table("fact_flights").select(*FACT_COLUMNS)

    @property
    def fact_rows(self) -> DataFrame:
        """The fact as reports read it (the surrogate key is simply not selected)."""
        return self.fact_flights
