"""Shapes of the physical plans that matter at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadence.operators import popularity
from cadence.operators.ranking import top_n
from cadence.plans import catalog_jobs, listener_jobs
from cadence.plans.registry import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "MapInPandas", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_group_top_n_limits_before_the_shuffle(spark):
    counts = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    plan = _plan(top_n(counts, [F.col("v").desc()], 3, by=["g"]))
    assert plan.count("WindowGroupLimit") >= 2


def test_large_per_group_limit_still_limits_before_the_shuffle(spark):
    counts = spark.range(5000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    ranked = top_n(counts, [F.col("v").asc()], 1001, by=["g"])
    assert _plan(ranked).count("WindowGroupLimit") >= 2
    assert ranked.count() == 3003


def test_overall_labelling_counts_by_hash_and_rereads_only_selected_keys(spark, data_root):
    plays = spark.read.parquet(f"{data_root}/sf0.01/plays.parquet")
    df = popularity.label_popularity(plays, 250)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    # Both rankings share one counting shuffle, whose aggregate keeps the earliest time
    # as a fixed-width value; the second read is a broadcast semi join to the selection.
    assert final.count("ReusedExchange") >= 1
    assert "min(coalesce(unix_micros(ts" in final
    assert "LeftSemi" in final and "BroadcastHashJoin" in final


def test_per_group_labelling_reads_the_history_once(spark, data_root):
    plays = spark.read.parquet(f"{data_root}/sf0.01/plays.parquet")
    df = popularity.label_popularity(plays, 10, by=["listener_id"])
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert final.count("ReusedExchange") >= 1
    assert "LeftSemi" not in final


def test_playlist_narrows_lookups_before_reducing_arrays(spark, data_root):
    plan = catalog_jobs.rule_playlist(spark, f"{data_root}/sf0.01")._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    depth = lambda text: [len(line) - len(line.lstrip(" :+-")) for line in lines if text in line]
    assert "LeftSemi" in plan and min(depth("LeftSemi")) > min(depth("max(struct(mean_bar_duration"))


def test_listening_statistics_aggregate_before_the_lookup_join(spark, data_root):
    for job in (listener_jobs.listener_audio_profile, listener_jobs.yearly_feature_trend,
                listener_jobs.genre_mix_by_listener, listener_jobs.genre_plays_by_year):
        plan = job(spark, f"{data_root}/sf0.01")._jdf.queryExecution().optimizedPlan().toString()
        below = plan[plan.index("Join"):]
        assert "Aggregate" in below, job.__name__
