"""Loading by batches ends with the tables of a full load, whatever happens on the way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.plans import increments, quality, warehouse


def tables_without_keys(spark, folder: str) -> dict[str, list]:
    """All rows of the five tables, with the weather's natural key instead of the surrogate one."""
    t = {name: warehouse.read_stored(spark, folder, name) for name in warehouse.WAREHOUSE_TABLES}
    weather = t["dim_weather"].select("weather_id", F.col("airport_id").alias("w_airport"), F.col("date_id").alias("w_day"))
    t["fact_flights"] = t["fact_flights"].join(weather, "weather_id", "left").drop("weather_id", "flight_id")
    t["dim_weather"] = t["dim_weather"].drop("weather_id")
    return {name: sorted(map(repr, df.select(sorted(df.columns)).collect())) for name, df in t.items()}


@pytest.fixture(scope="module")
def full(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("full"))
    warehouse.load_warehouse(spark, small_dir, folder)
    return tables_without_keys(spark, folder)


def test_batches_stops_and_repeats_end_as_a_full_load(spark, small_dir, tmp_path, full, monkeypatch):
    folder, switches = str(tmp_path), []

    def stops_at_the_second(*args):
        switches.append(args)
        if len(switches) == 2:
            raise KeyboardInterrupt
        return publish(*args)

    publish = increments.publish
    monkeypatch.setattr(increments, "publish", stops_at_the_second)
    with pytest.raises(KeyboardInterrupt):
        increments.incremental_load(spark, small_dir, folder)
    first = increments.read_log(spark, folder).collect()
    assert len(first) == 1  # the stopped batch left nothing behind
    keys = {r["flight_id"] for r in warehouse.read_stored(spark, folder, "fact_flights").collect()}
    log = sorted(increments.incremental_load(spark, small_dir, folder).collect())
    assert log[0] == first[0] and len(log) > 2
    assert tables_without_keys(spark, folder) == full
    fact = warehouse.read_stored(spark, folder, "fact_flights")
    ids = sorted(r["flight_id"] for r in fact.select("flight_id").collect())
    assert ids == list(range(1, log[-1]["total_flights"] + 1)) and keys == set(range(1, len(keys) + 1))
    assert sum(r["flights_added"] for r in log) == log[-1]["total_flights"]
    parts = len(switches)
    assert sorted(increments.incremental_load(spark, small_dir, folder).collect()) == log and len(switches) == parts


def test_a_batch_that_breaks_a_check_changes_nothing(spark, small_dir, tmp_path, monkeypatch):
    bad = spark.createDataFrame([("fact_flights", "dep_delay_min", 1)], "table_name string, column_name string, violations bigint")
    monkeypatch.setattr(quality, "type_bounds", lambda p: bad)
    with pytest.raises(warehouse.WarehouseCheckError):
        increments.incremental_load(spark, small_dir, str(tmp_path))
    assert increments.current_parts(spark, str(tmp_path)) == []
