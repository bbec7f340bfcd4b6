"""Model steps and report filters on small rows made up for these tests, with known answers."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.operators import model as M
from tarmac.operators.reports import filter_slice
from tarmac.plans import sql

TRAINING = ("flight_id long, flight_date_id int, dep_airport_id string, arr_airport_id string, airline_id string, "
            "dep_time_label string, is_delayed_15 boolean, tavg double, prcp double, wspd double, month int, "
            "day_of_week int, is_weekend boolean")


def _row(i, slot="Morning", airline="A", late=False, tavg=1.0):
    return (i, 20230105, "AAA", "BBB", airline, slot, late, tavg, 0.5, 3.0, 1, 4, False)


def test_incomplete_rows_go_before_departures_are_counted(spark):
    rows = spark.createDataFrame([_row(1), _row(2), _row(3, tavg=None), _row(4, "Night"), _row(5, None)], TRAINING)
    column = "num_departures_same_slot_airport"
    assert {r["flight_id"]: r[column] for r in M.congestion(rows).collect()} == {1: 3, 2: 3, 3: 3, 4: 1, 5: None}
    assert {r["flight_id"]: r[column] for r in M.prepare_features(rows).collect()} == {1: 2, 2: 2, 4: 1}


def test_training_table_keeps_flights_without_weather(spark):
    fact = spark.createDataFrame([(1, 20230105, "AAA", "BBB", "A", "Night", True, 7), (2, 20230105, "AAA", "BBB", "A", "Night", False, None)],
                                 "flight_id long, flight_date_id int, dep_airport_id string, arr_airport_id string, "
                                 "airline_id string, dep_time_label string, is_delayed_15 boolean, weather_id long")
    weather = spark.createDataFrame([(7, 1.5, 0.0, 9.0)], "weather_id long, tavg double, prcp double, wspd double")
    days = spark.createDataFrame([(20230105, 1, 4, False)], "date_id int, month int, day_of_week int, is_weekend boolean")
    table = M.training_table(fact, weather, days)
    assert {r["flight_id"]: (r["tavg"], r["month"]) for r in table.collect()} == {1: (1.5, 1), 2: (None, 1)}
    assert [r["flight_id"] for r in M.limit_rows(table, 1).collect()] == [1]


def test_fitted_model_encodes_scales_and_is_penalised_as_stated(spark):
    rows = M.prepare_features(spark.createDataFrame(
        [_row(i, airline="AB"[i % 2], late=i % 3 == 0 or i > 30, tavg=float(i % 7)) for i in range(40)], TRAINING))
    model = M.fit(rows)
    new = rows.limit(1).withColumn("airline_id", F.lit("unseen")).withColumn("tavg", F.lit(5.0))
    found = M.encoded(model, new, ["airline_id_oh", "tavg_z"]).first()
    known = np.array([i % 7 for i in range(40)], float)
    assert found["airline_id_oh"].toArray().tolist() == [0.0, 0.0]
    assert found["tavg_z"] == pytest.approx((5 - known.mean()) / known.std())
    # At the minimum of summed log-loss plus half the squared weights, the gradient is zero.
    scored = model.transform(rows).select("features", "probability", "label").collect()
    error = np.array([r["probability"][1] - r["label"] for r in scored])
    gradient = error @ np.array([r["features"].toArray() for r in scored]) + model.stages[-1].coefficients.toArray()
    assert abs(error.sum()) < 0.01 and np.abs(gradient).max() < 0.01


def test_slices_by_day_airport_and_airline(spark):
    rows = spark.createDataFrame([("2023-01-01", "AAA", "X"), ("2023-01-02", "AAA", "Y"), ("2023-01-03", "BBB", "X")],
                                 "day string, dep_airport_id string, airline_id string").withColumn("full_date", F.to_date("day"))

    def days(**one):
        return sorted(r["day"][-1] for r in filter_slice(rows, **one).collect())

    assert days() == ["1", "2", "3"] and days(start="2023-01-02") == ["2", "3"] and days(end="2023-01-02") == ["1", "2"]
    assert days(airport="AAA") == ["1", "2"] and days(airline="X") == ["1", "3"] and days(airport="AAA", airline="X") == ["1"]


def test_sql_parameters_are_values(spark):
    spark.createDataFrame([("x' OR '1'='1",), ("y",)], "name string").createOrReplaceTempView("named")
    found = sql.run_sql(spark, "SELECT count(*) AS n FROM named WHERE name = :name", {"name": "x' OR '1'='1"})
    assert found.first()["n"] == 1
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        sql.run_sql(spark, "SELECT :missing").collect()
