"""Backtests by year: what a model may know of each year, and what later plays may change."""

from __future__ import annotations

import pytest

from cadence.operators import popularity
from cadence.plans import model_jobs
from cadence.session import table_path


def test_later_plays_leave_earlier_years_unchanged(spark, data_root, scratch_dir):
    whole, early = f"{data_root}/sf0.01", f"{scratch_dir}/early"
    for name in ("plays", "artist_hits", "track_features", "track_analysis"):
        table = spark.read.parquet(table_path(whole, name))
        if name == "plays":
            table = table.where("ts < '2022-01-01'")
        table.write.parquet(table_path(early, name))
    small = {"trees": 5, "max_iter": 20}
    rows = {r.year: r for r in model_jobs.backtest_by_year(spark, whole, **small).collect()}
    before = {r.year: r for r in model_jobs.backtest_by_year(spark, early, **small).collect()}
    assert before and before == {y: r for y, r in rows.items() if y < 2022}
    assert max(rows) == 2024
    for r in rows.values():
        assert 0 <= r.correct <= r.test_rows and r.accuracy == r.correct / r.test_rows
