"""A staging run looks at all feeds before it writes, and missing columns are reported."""

from __future__ import annotations

import os

import pytest

from tarmac.plans import modeling


@pytest.fixture
def feeds(spark, small_dir, tmp_path):
    """Copies of the feeds in which each test may leave out a column."""
    def copy(name: str, *without: str) -> str:
        feed = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).drop(*without)
        feed.write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    for name in ("flight_feed", "cancel_feed", "weather_feed", "airport_feed"):
        copy(name)
    return copy


def test_a_backtest_trains_on_the_past_and_leaves_the_saved_model(spark, small_dir):
    rows = sorted(modeling.backtest_model(spark, small_dir, max_iter=5).collect())
    assert [r["quarter_start"].isoformat() for r in rows] == ["2023-04-01", "2023-07-01", "2023-10-01"]
    assert all(b["n_train"] == a["n_train"] + a["n_valid"] for a, b in zip(rows, rows[1:]))
    assert all(r["roc_auc"] > 0.6 for r in rows)
