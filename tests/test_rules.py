"""Cleaning, joining and scoring rules on small hand-built rows.

All rows here are made up for the tests; the odd values (padded and
lower-case codes, null markers, impossible dates, negative delays, repeats)
are deliberate.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tarmac.functions import clean_code, clean_name, parse_day_of_timestamp_text, parse_iso_date, parse_number
from tarmac.operators import model, numbering, reports, staging
from tarmac.sources.feeds import AIRPORT_FEED_SCHEMA, CANCEL_FEED_SCHEMA, FLIGHT_FEED_SCHEMA, WEATHER_FEED_SCHEMA

TS = dt.datetime(2023, 1, 2, 3, 4, 5)


def flight(**kw):
    base = {f.name: None for f in FLIGHT_FEED_SCHEMA.fields}
    base.update({"FlightDate": "2023-01-01", "Airline": "Air One", "Dep_Airport": "AAA", "Arr_Airport": "BBB",
                 "Tail_Number": "N1", "DepTime": "1230", "DepTime_label": "Afternoon", "Dep_Delay": "10",
                 "received_at": TS})
    base.update(kw)
    return tuple(base[f.name] for f in FLIGHT_FEED_SCHEMA.fields)


def flights_df(spark, *rows):
    return spark.createDataFrame(list(rows), FLIGHT_FEED_SCHEMA)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [("\tjfk ", "JFK"), ("NA", None), ("", None), ("  ", None),
                                           (" lax　", "LAX"), (None, None), ("N/A", None)])
def test_codes_are_stripped_and_upper_cased(spark, text, expected):
    assert one(spark, clean_code, text) == expected


def test_names_keep_case(spark):
    assert one(spark, clean_name, " Air One\t") == "Air One"


@pytest.mark.parametrize("text,expected", [(" 5", 5.0), ("-3", -3.0), ("1.50", 1.5), ("1e2", 100.0), ("x", None),
                                           ("NaN", None), ("1d", None), ("Infinity", None), ("1-2", None),
                                           ("", None), (None, None), (".5", 0.5), ("1 2", None)])
def test_numbers_read_only_from_decimal_text(spark, text, expected):
    assert one(spark, parse_number, text) == expected


@pytest.mark.parametrize("text,expected", [("2023-02-28", dt.date(2023, 2, 28)), ("2023-02-30", None),
                                           ("2023-13-01", None), ("unknown", None), ("", None),
                                           ("2023-1-05", None), (" 2023-01-05", None)])
def test_flight_dates_must_be_real_iso_days(spark, text, expected):
    assert one(spark, parse_iso_date, text) == expected


@pytest.mark.parametrize("text,expected", [("2023-03-01 10:00:00", dt.date(2023, 3, 1)),
                                           ("2023-02-29", None), ("2023-03-01 25:00:00", None), ("", None)])
def test_weather_times_give_their_day(spark, text, expected):
    assert one(spark, parse_day_of_timestamp_text, text) == expected


def test_flight_cleaning_order(spark):
    rows = flights_df(
        spark,
        flight(),
        flight(),                                           # exact repeat: counted once
        flight(Dep_Delay="-3"), flight(Dep_Delay="-5"),     # differ before clipping: both stay
        flight(Dep_Airport=" aaa\t", DepTime="2400"),      # same key after stripping; 2400 has no hour
        flight(DepTime="-5", Dep_Delay="NA"),
        flight(FlightDate="2023-02-30"),                    # dropped: invalid date
        flight(Airline="  "),                               # dropped: empty airline
        flight(Dep_Airport=None),                           # dropped: no airport
    )
    out = staging.clean_flights(rows).collect()
    assert len(out) == 5
    zero = [r for r in out if r["Dep_Delay"] == 0.0]
    assert len(zero) == 2
    hours = sorted((r["DepTime"], r["dep_hour"]) for r in out)
    assert (2400, None) in hours and (-5, None) in hours and (1230, 12) in hours
    assert {r["Dep_Airport"] for r in out} == {"AAA"}
    rejects = staging.flight_rejects(rows).collect()
    assert sorted(r["reason"] for r in rejects) == ["Airline", "Dep_Airport", "FlightDate"]


def test_flags_follow_the_column_mode(spark):
    def canc(line, tail, c, d):
        return (line, "2023-01-01", "Air One", tail, "AAA", None, c, d)
    feed = spark.createDataFrame([canc(1, "N1", "yes", "1"), canc(2, "N2", "1", "yes"), canc(3, "N3", "Y", "0"),
                                  canc(4, "N1", "0", "0")], CANCEL_FEED_SCHEMA)
    flags = {r["Tail_Number"]: (r["is_cancelled"], r["is_diverted"])
             for r in staging.decode_flags(staging.clean_cancellations(feed)).collect()}
    # Cancelled has a number ("1"), so words are false; Diverted too ("1", "0").
    assert flags == {"N1": (False, True), "N2": (True, False), "N3": (False, False)}
    text_only = spark.createDataFrame([canc(1, "N1", "yes", "t"), canc(2, "N2", "no", None)], CANCEL_FEED_SCHEMA)
    flags = {r["Tail_Number"]: (r["is_cancelled"], r["is_diverted"])
             for r in staging.decode_flags(staging.clean_cancellations(text_only)).collect()}
    assert flags == {"N1": (True, True), "N2": (False, False)}


def test_cancellation_join_keeps_flights_and_ignores_null_tails(spark):
    fl = staging.clean_flights(flights_df(spark, flight(Tail_Number="N1"), flight(Tail_Number="N1", DepTime="900"),
                                          flight(Tail_Number=None)))
    feed = spark.createDataFrame([(1, "2023-01-01", "Air One", "N1", "aaa", None, "1", "0"),
                                  (2, "2023-01-01", "Air One", None, "AAA", None, "1", "1")], CANCEL_FEED_SCHEMA)
    out = staging.attach_cancellations(fl, staging.decode_flags(staging.clean_cancellations(feed))).collect()
    assert len(out) == 3
    assert sorted(r["is_cancelled"] for r in out) == [False, True, True]


def test_first_listing_wins_and_coordinates_parse(spark):
    feed = spark.createDataFrame([(2, "abc", "Second", None, None, None, "1.0", "2.0"),
                                  (1, " ABC ", "First", "", "ST", "USA", "n/a", ""),
                                  (3, "", "Blank", None, None, None, None, None)], AIRPORT_FEED_SCHEMA)
    out = staging.clean_airports(feed).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["airport_id"], r["name"], r["city"], r["state"], r["latitude"], r["longitude"]) == \
        ("ABC", "First", None, "ST", None, None)


def test_weather_rollup_sums_and_means(spark):
    rows = [("aaa", "2023-01-01", 1.0, None, None, None, None, None, 10.0, None),
            ("AAA ", "2023-01-01 12:00:00", 3.0, None, None, None, None, None, float("nan"), None),
            ("AAA", "2023-01-01", None, None, None, None, None, None, None, None),
            ("AAA", "2023-02-29", 5.0, None, None, 9.0, None, None, None, None)]
    feed = spark.createDataFrame(rows, WEATHER_FEED_SCHEMA)
    out = staging.clean_weather(feed).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["tavg"], r["prcp"], r["snow"], r["wspd"]) == (2.0, 0.0, 0.0, 10.0)


def test_number_rows_is_dense_with_a_hot_key(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3 == 0).cast("int").alias("k"), F.col("id"))
    out = numbering.number_rows(df, "n", numbering.hash_bucket(["k", "id"], 16), ["k", "id"], max_buckets=16)
    vals = sorted(r["n"] for r in out.collect())
    assert vals == list(range(1, 5001))
    again = {r["id"]: r["n"] for r in numbering.number_rows(
        df.repartition(7), "n", numbering.hash_bucket(["k", "id"], 16), ["k", "id"], max_buckets=16).collect()}
    assert again == {r["id"]: r["n"] for r in out.collect()}


def test_histogram_edges(spark):
    one_value = spark.createDataFrame([(5.0,), (5.0,), (None,)], "avg_dep_delay double")
    rows = reports.delay_histogram(one_value).collect()
    assert [(r["bin"], r["bin_start"], r["bin_end"], r["num_days"]) for r in rows] == [(1, 5.0, 5.0, 2)]
    assert reports.delay_histogram(spark.createDataFrame([(None,)], "avg_dep_delay double")).count() == 0
    spread = spark.createDataFrame([(0.0,), (40.0,), (39.999,), (1.0,)], "avg_dep_delay double")
    got = {r["bin"]: r["num_days"] for r in reports.delay_histogram(spread).collect()}
    assert len(got) == 40 and got[1] == 1 and got[2] == 1 and got[40] == 2 and sum(got.values()) == 4


def test_correlation_nulls_for_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 0.5, 3.0, 1.0, 2.0), (2.0, 0.6, 3.0, 2.0, 1.0), (3.0, 0.9, 3.0, 4.0, 0.0)],
                               "avg_dep_delay double, delay_rate double, tavg double, prcp double, wspd double")
    c = {(r["feature_x"], r["feature_y"]): r["corr"] for r in reports.weather_correlation(df).collect()}
    assert len(c) == 25
    assert c[("tavg", "tavg")] is None and c[("tavg", "prcp")] is None
    assert c[("avg_dep_delay", "avg_dep_delay")] == 1.0
    assert math.isclose(c[("avg_dep_delay", "wspd")], -1.0)
    assert c[("prcp", "wspd")] == c[("wspd", "prcp")]


def brute_auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def test_exact_auc_matches_all_pairs(spark):
    import random
    rnd = random.Random(7)
    pairs = [(round(rnd.random(), 2), rnd.random() < 0.3) for _ in range(400)]
    df = spark.createDataFrame(pairs, "probability double, is_delayed_15 boolean")
    got = model.roc_auc(df).first()
    assert math.isclose(got["roc_auc"], brute_auc(pairs), rel_tol=1e-12)
    assert got["n_pos"] == sum(y for _, y in pairs)
    approx = model.roc_auc_binned(df).first()["roc_auc_approx"]
    assert abs(approx - got["roc_auc"]) <= 0.01


def test_classification_report_and_thresholds(spark):
    rows = [(0.9, True, True), (0.6, False, True), (0.4, True, False), (0.2, False, False), (0.1, False, False)]
    df = spark.createDataFrame(rows, "probability double, is_delayed_15 boolean, prediction boolean")
    rep = {r["class_label"]: r for r in model.classification_report(df).collect()}
    assert rep["1"]["precision"] == 0.5 and rep["1"]["recall"] == 0.5 and rep["1"]["support"] == 2
    assert math.isclose(rep["0"]["precision"], 2 / 3) and math.isclose(rep["0"]["recall"], 2 / 3)
    assert rep["accuracy"]["f1"] == 0.6 and rep["accuracy"]["support"] == 5
    assert math.isclose(rep["weighted avg"]["recall"], 0.6)
    th = {r["threshold"]: r for r in model.threshold_metrics(df).collect()}
    assert th["0.3"]["predicted_true"] == 3 and math.isclose(th["0.3"]["recall"], 1.0)
    assert th["0.7"]["predicted_true"] == 1 and th["0.7"]["precision"] == 1.0
    none = df.where("probability > 2")
    assert model.threshold_metrics(none.union(df.where("probability < 0.3"))).where(
        "threshold = '0.7'").first()["precision"] == 0.0


def test_split_quotas_largest_remainder(spark):
    df = spark.range(1, 101).select(F.col("id").alias("flight_id"), (F.col("id") % 3 == 0).alias("is_delayed_15"))
    out = model.stratified_split(df, 0.2, 42)
    counts = {(r["split"], r["is_delayed_15"]): r["rows"] for r in model.split_counts(out).collect()}
    # n = 100, p = 33, v = 20: floor(6.6) = 6 and floor(13.4) = 13, remainder to the larger fraction (true).
    assert counts[("valid", True)] == 7 and counts[("valid", False)] == 13
    again = {r["flight_id"] for r in model.stratified_split(df.repartition(5), 0.2, 42).where("split = 'valid'").collect()}
    assert again == {r["flight_id"] for r in out.where("split = 'valid'").collect()}
