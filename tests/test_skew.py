"""A key holding a third of all rows is split across tasks, not gathered in one."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.plans import label_jobs, listener_jobs, lookup_jobs
from cadence.schemas import AUDIO_FEATURES, PLAYS

SKEW_CONF = {
    # Treat every lookup as large, so the joins are sort-merge joins, and make the
    # skew thresholds small enough for test-sized data.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def skew_session(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def skewed_plays(spark, rows=150_000):
    """Made-up plays: track 0 and listener 0 each hold a third of the rows."""
    ids = spark.range(rows)
    track = F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 5000)
    listener = F.when(F.col("id") % 3 == 1, F.lit(0)).otherwise(F.col("id") % 997)
    base = {f.name: F.lit(None).cast(f.dataType) for f in PLAYS.fields}
    base.update({
        "ts": F.lit(dt.datetime(2023, 1, 1)).cast("timestamp"),
        "listener_id": listener.cast("long"),
        "ms_played": F.lit(1000).cast("long"),
        "master_metadata_track_name": F.concat(F.lit("song "), track.cast("string")),
        "master_metadata_album_artist_name": F.concat(F.lit("artist "), (track % 300).cast("string")),
        "track_uri": F.concat(F.lit("lib:track:t"), track.cast("string")),
        "source_file": F.lit("f.json"),
    })
    return ids.select(*[base[f.name].alias(f.name) for f in PLAYS.fields])


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def skewed_tables(skew_session, scratch_dir):
    """A tables folder whose plays give one track and one listener a third of the rows."""
    spark = skew_session
    skewed_plays(spark).write.parquet(f"{scratch_dir}/plays.parquet")
    hits = spark.range(300).select(
        F.concat(F.lit("artist "), F.col("id").cast("string")).alias("query"),
        F.lit(1).alias("search_rank"), F.lit("a").alias("artist_id"), F.lit("n").alias("name"),
        F.array(F.lit("pop")).alias("genres"), F.lit(1).cast("long").alias("followers"),
        F.lit(1).alias("popularity"), F.lit(dt.datetime(2024, 1, 1)).cast("timestamp").alias("fetched_at"))
    hits.write.parquet(f"{scratch_dir}/artist_hits.parquet")
    features = spark.range(5000).select(
        F.concat(F.lit("t"), F.col("id").cast("string")).alias("track_id"),
        F.lit(dt.datetime(2024, 1, 1)).cast("timestamp").alias("fetched_at"),
        F.struct(*[F.lit(0.5).cast(f.dataType).alias(f.name) for f in AUDIO_FEATURES.fields])
        .alias("audio_features"))
    features.write.parquet(f"{scratch_dir}/track_features.parquet")
    return scratch_dir


def test_enrichment_join_splits_the_hot_track(skew_session, skewed_tables):
    enriched = lookup_jobs.enriched_plays(skew_session, skewed_tables)
    plan = _final_plan(enriched)
    assert "SortMergeJoin" in plan and "skew=true" in plan
    assert enriched.count() == 150_000


def test_listen_count_join_splits_the_hot_track(skew_session, skewed_tables):
    counted = label_jobs.listen_count_per_play(skew_session, skewed_tables)
    plan = _final_plan(counted)
    assert "skew=true" in plan
    hot = counted.where(F.col("track_artist") == "song 0 - artist 0")
    expected = hot.count()
    assert expected > 50_000
    assert [r[0] for r in hot.select("track_listen_count").distinct().collect()] == [expected]


def test_listener_profile_joins_one_row_per_listener_and_track(skew_session, skewed_tables):
    profile = listener_jobs.listener_audio_profile(skew_session, skewed_tables)
    assert sum(r.plays for r in profile.collect()) == 150_000
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [listener_id" in plan[plan.index("Join"):]
