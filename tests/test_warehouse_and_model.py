"""Laws of the warehouse load, the checks and the model on the smallest table set."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.operators import model as M
from tarmac.plans import modeling, warehouse
from tarmac.plans.pipeline import FlightWarehouse


def _rounded(df):
    """Doubles rounded to 9 places: averages differ in the last bits with summation order."""
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_load_builds_all_tables_from_stored_rows(spark, small_dir):
    tables = warehouse.build_checked_tables(FlightWarehouse(spark, small_dir))
    assert not [f for table in tables.values() for f in table.inputFiles() if "_feed" in f]


def test_load_refuses_on_violation(spark, small_dir, monkeypatch):
    from tarmac.plans import quality as Qp
    bad = lambda p: spark.createDataFrame([("fact_flights", "dep_delay_min", 1)],  # one fake violation
                                          "table_name string, column_name string, violations bigint")
    monkeypatch.setattr(Qp, "type_bounds", bad)
    target = tempfile.mkdtemp(prefix="warehouse-")
    with pytest.raises(warehouse.WarehouseCheckError):
        warehouse.load_warehouse(spark, small_dir, target)
    assert not os.listdir(target)


def test_missing_model_is_an_error(spark):
    with pytest.raises(M.ModelNotFoundError):
        M.load_model(spark, tempfile.mkdtemp(prefix="no-model-"))


def test_model_quality_and_roundtrip(spark, small_dir):
    metrics = modeling.train_model(spark, small_dir).first()
    assert metrics["roc_auc"] >= 0.60 and metrics["accuracy"] >= 0.60
    split = {(r["split"], r["is_delayed_15"]): r["rows"] for r in modeling.stratified_split(spark, small_dir).collect()}
    assert metrics["n_valid"] == split[("valid", True)] + split[("valid", False)]
    rt = modeling.model_roundtrip(spark, small_dir).collect()
    assert len(rt) == metrics["n_valid"]
    assert all(math.isclose(r["probability_saved"], r["probability_loaded"], rel_tol=1e-12) for r in rt)
    scores = modeling.score_flights(spark, small_dir)
    everything = modeling.score_all_flights(spark, small_dir)
    both = scores.join(everything.select("flight_id", F.col("probability").alias("p2")), "flight_id")
    assert both.where(F.abs(F.col("probability") - F.col("p2")) > 1e-12).count() == 0
    assert everything.count() == modeling.prepare_features(spark, small_dir).count()
    sc = modeling.score_scenarios(spark, small_dir).collect()
    assert len(sc) == spark.read.parquet(os.path.join(small_dir, "delay_scenarios.parquet")).count()
    assert all((r["delay_probability"] is None) == (not r["complete"]) for r in sc)
    assert all(0.0 <= r["delay_probability"] <= 1.0 for r in sc if r["complete"])


def test_indicators_hold_one_entry_per_known_value(spark, small_dir):
    rows = modeling.one_hot_features(spark, small_dir).limit(200).collect()
    vectors = [r["dep_airport_id_onehot"] for r in rows]
    assert {v.size for v in vectors} == {vectors[0].size} and vectors[0].size > 1
    assert all(len(v.indices) <= 1 and set(v.values) <= {1.0} for v in vectors)


def test_reports_read_the_stored_warehouse(spark, small_dir):
    from tarmac.plans import anomalies, reports

    target = tempfile.mkdtemp(prefix="warehouse-")
    warehouse.load_warehouse(spark, small_dir, target).collect()
    for job, kw in ((reports.delay_overview, {"start": "2023-03-01", "end": "2023-03-31", "airport": None}),
                    (reports.airline_performance, {}), (reports.weather_impact, {}),
                    (anomalies.all_airport_anomalies, {})):
        built = _rounded(job(spark, small_dir, **kw))
        stored = _rounded(job(spark, small_dir, warehouse_dir=target, **kw))
        assert built.exceptAll(stored).count() == 0 and stored.exceptAll(built).count() == 0
    plan = reports.delay_overview(spark, small_dir, start="2023-03-01", end="2023-03-02",
                                  warehouse_dir=target)._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower() or "PartitionFilters: [isnotnull(flight_date_id" in plan
