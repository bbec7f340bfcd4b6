"""Scale helpers: numbers and bounds that hold at any size; only small scans are spread."""

from __future__ import annotations

import os

from tarmac.functions import round_half_away
from tarmac.operators import model as M
from tarmac.operators import numbering
from tarmac.plans.pipeline import FlightWarehouse
from tarmac.plans.quality import checked_tables
from tarmac.sources.feeds import spread_small_scan
from tarmac.sources.sinks import replace_table


def test_flight_ids_do_not_depend_on_file_layout(spark, small_dir):
    values = spark.read.parquet(os.path.join(small_dir, "flight_feed.parquet")).select("FlightDate", "Airline", "received_at")
    columns = values.columns

    def numbered(df):
        bucket = numbering.hash_bucket(columns)
        return numbering.number_rows(df, "n", bucket, columns).distinct()

    one, many = numbered(values.coalesce(1)), numbered(values.repartition(9))
    assert one.exceptAll(many).count() == 0 and one.count() == values.count()


def test_unused_numbers_need_no_second_pass(spark):
    numbered = numbering.number_rows(spark.range(50), "n", numbering.hash_bucket(["id"]), ["id"])
    assert sorted(r["n"] for r in numbered.collect()) == list(range(1, 51))
    plan = numbered.select("id")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan


def test_fact_checks_clean_the_feeds_once(spark, small_dir):
    p = FlightWarehouse(spark, small_dir)
    tables = checked_tables(p)
    assert p.fact_values.inputFiles()
    assert not [f for t in (p.fact_values, tables["dim_date"], tables["dim_airline"]) for f in t.inputFiles() if "_feed" in f]


def test_binned_roc_area_is_close_and_bounded(spark):
    scores = spark.range(1900).selectExpr(
        "0.2 + id / 1e6 as probability", "pmod(xxhash64(id), 1900) < id as is_delayed_15")
    assert M.with_score_bin(scores, 1000, "b").select("b").distinct().count() <= 1000
    exact, binned = M.roc_auc(scores).first(), M.roc_auc_binned(scores).first()
    assert abs(exact["roc_auc"] - binned["roc_auc_approx"]) < 1e-3


def test_too_large_values_stay_visible(spark):
    row = spark.sql("select 1e30D as a, -1e30D as b, double('NaN') as c, 3.375D as d").select(
        *[round_half_away(c, 2).alias(c) for c in "abcd"]).first()
    assert row["a"] > 1e25 and row["b"] < -1e25 and row["c"] is None and float(row["d"]) == 3.38


def test_replacing_a_table_leaves_no_old_partition(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for k in (1, 2):
            replace_table(spark.range(3).selectExpr("id", f"{k} as k"), str(tmp_path / "t"), ["k"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert {r["k"] for r in spark.read.parquet(str(tmp_path / "t")).collect()} == {2}


def test_spread_only_under_split_scans(spark, small_dir):
    target = spark.sparkContext.defaultParallelism
    feed = spark.read.parquet(os.path.join(small_dir, "flight_feed.parquet"))
    spread = spread_small_scan(feed)
    assert spread.rdd.getNumPartitions() >= min(target, max(1, feed.rdd.getNumPartitions()))
    wide = spark.range(0, 1000, numPartitions=target * 2)
    assert spread_small_scan(wide) is wide
    assert spread.count() == feed.count()
