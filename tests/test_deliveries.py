"""Feeds delivered as CSV, repeated reports, borrowed weather and the history of the delay mart; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tarmac.operators import marts, quality, weather_gaps
from tarmac.plans.quality import feed_contents
from tarmac.sources.feeds import AIRPORT_FEED_SCHEMA, read_feed


def test_csv_text_is_kept_character_for_character(spark, tmp_path):
    names = ['A "quoted", name', "two\nlines", " spaced ", "back\\slash", "Zürich 機場", "NA", "", None, "x\r\ny"]
    rows = pd.DataFrame({"feed_line": range(len(names)), "IATA_CODE": "QQA", "AIRPORT": names})
    (tmp_path / "airport_feed.csv").mkdir()
    for part in range(2):
        rows[part::2].to_csv(tmp_path / "airport_feed.csv" / f"part-{part}.csv", index=False, lineterminator="\n")
    feed = read_feed(spark, f"file://{tmp_path}", "airport_feed")
    assert feed.schema == AIRPORT_FEED_SCHEMA
    assert [r["AIRPORT"] for r in feed.orderBy("feed_line").collect()] == [n or None for n in names]
    counts = {r["column_name"]: tuple(r)[2:] for r in quality.column_contents(feed, "airport_feed").collect()}
    assert counts["AIRPORT"] == (9, 6, 6) and counts["IATA_CODE"] == (9, 9, 1) and counts["CITY"] == (9, 0, 0)


def test_a_missing_feed_is_an_error_on_any_file_system(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="flight_feed"):
        feed_contents(spark, f"file://{tmp_path}")


def test_contents_of_an_empty_table_and_of_equal_numbers(spark):
    none = spark.createDataFrame([], "a string, b double")
    assert sorted(map(tuple, quality.column_contents(none, "t").collect())) == [("t", "a", 0, 0, 0), ("t", "b", 0, 0, 0)]
    numbers = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (None,), (1.5,)], "b double")
    assert [tuple(r) for r in quality.column_contents(numbers, "t").collect()] == [("t", "b", 5, 3, 2)]


def test_reports_of_one_departure_differ_in_the_named_columns(spark):
    day = dt.date(2023, 5, 1)
    rows = [(day, "T1", "QQA", 900, "Air A", -3.0), (day, "T1", "QQA", 900, "Air A", -5.0), (day, "T1", "QQA", 900, None, -5.0),
            (day, "T2", "QQA", 900, "Air A", None), (day, None, "QQA", 900, "Air A", 1.0), (day, None, "QQA", 900, "Air A", 2.0)]
    flights = spark.createDataFrame(rows, "FlightDate date, Tail_Number string, Dep_Airport string, DepTime int, Airline string, Dep_Delay double")
    assert [tuple(r) for r in quality.repeated_reports(flights).collect()] == [
        (day, "T1", "QQA", 900, 3, ["Airline", "Dep_Delay"])]


def test_weather_comes_from_the_nearest_airport_and_ties_go_to_the_smallest_id():
    day = pd.DataFrame({
        "airport_id": ["QQD", "QQC", "QQB", "QQA", "QQE"], "date": dt.date(2023, 5, 1), "latitude": [0.0, 0.0, 0.0, 50.0, None],
        "longitude": [0.0, 1.0, -1.0, 0.0, 0.0], "tavg": [None, 3.0, 2.0, 9.0, None], "prcp": [0.0, None, None, None, 7.0], "wspd": None})
    got = weather_gaps.fill_day(day).set_index("airport_id")
    assert (got.loc["QQD", "tavg"], got.loc["QQD", "tavg_from"]) == (2.0, "QQB")
    assert got["prcp_from"].to_dict() == {"QQA": "QQD", "QQB": "QQD", "QQC": "QQD", "QQD": "QQD", "QQE": "QQE"}
    assert got.loc["QQE", "tavg_from"] is None and got["wspd_from"].isna().all()


def test_states_valid_on_a_day_are_the_mart_of_what_had_arrived(spark):
    day = dt.date(2023, 5, 1)
    arrived = [(dt.datetime(2023, 5, d, 23, 59), delay) for d, delay in ((1, 20.0), (1, None), (4, 5.0), (9, 40.0))]
    flights = spark.createDataFrame([(20230501, day, "QQA", "Air A", at, delay) for at, delay in arrived],
                                    "date_id int, FlightDate date, Dep_Airport string, Airline string, received_at timestamp, Dep_Delay double")
    history = marts.delays_daily_history(flights).collect()
    for seen in (1, 3, 4, 8, 9, 20):
        on = dt.date(2023, 5, seen)
        state = [tuple(r)[5:] for r in history if r["valid_from"] <= on and (r["valid_to"] is None or r["valid_to"] >= on)]
        so_far = flights.where(f"received_at < timestamp'2023-05-{seen:02d}' + interval 1 day")
        assert state == [tuple(r)[4:] for r in marts.delays_daily(so_far).collect()]
