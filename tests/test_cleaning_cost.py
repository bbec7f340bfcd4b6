"""Cleaning of the flight feed: code short enough to be compiled, and the same values for tidy and untidy text."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tarmac.functions import clean_name, clean_plain_code, parse_iso_date, parse_number
from tarmac.functions.numbers import DECIMAL_PATTERN
from tarmac.operators import staging
from tarmac.sources.feeds import FLIGHT_FEED_SCHEMA

#: The JVM only interprets longer methods, which is several times slower.
LONGEST_COMPILED_METHOD = 8000


def test_cleaning_is_short_enough_to_be_compiled(spark, tmp_path):
    feed = spark.range(3).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in FLIGHT_FEED_SCHEMA])
    feed.write.parquet(str(tmp_path / "feed"))
    feed = spark.read.parquet(str(tmp_path / "feed"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        plan = staging.complete_flights(feed)._jdf.queryExecution().executedPlan()
        debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
        stages = debug.codegenStringSeq(plan)
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sizes and max(sizes) < LONGEST_COMPILED_METHOD


def test_tidy_and_untidy_text_give_the_same_values(spark):
    # Made-up texts with the flaws that feeds have.
    texts = ["12", "-3.5", " 7\t", " 8　", "1e3", ".5", "5.", "1-2", "e", "+", "", "  ", "NaN", "1d", "0x1p3", "\x017", "7\n", "NA", " NA",
             "a b", "a\nb", "ab\n", "été", " é ", "2023-02-28", "2023-02-30", "2023-2-8", " 2023-02-28", "2023-02-28T", "0000-01-01", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_number("t").alias("number"), clean_name("t").alias("name"), clean_plain_code("t").alias("code"),
        parse_iso_date("t").cast("string").alias("day")).collect()
    space = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0　"
    for row in rows:
        text = row["t"]
        bare = (text or "").strip(space)
        assert row["number"] == (float(bare) if re.fullmatch(DECIMAL_PATTERN, bare) else None), text
        assert row["name"] == (None if text in ("NA", "NaN") else bare or None), text
        assert row["code"] == (bare.upper() or None), text
        assert row["day"] == (text if text in ("2023-02-28", "0000-01-01") else None), text
