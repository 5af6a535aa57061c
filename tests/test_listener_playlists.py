"""Playlists reach the whole genre, and popular tracks or shelves do not gather in one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadence.plans import listener_playlist_jobs as jobs
from cadence.schemas import MODEL_FEATURES
from test_skew import skew_session, skewed_plays


def _catalogue(spark, n):
    """Made-up candidate tracks of one genre."""
    return spark.range(n).select(
        F.concat(F.lit("t"), "id").alias("uri"), F.lit("pop").alias("genre"), F.lit("song").alias("track"),
        F.lit("band").alias("artist"), *[F.rand(i).alias(f) for i, f in enumerate(MODEL_FEATURES)])


def test_every_track_of_a_large_genre_can_be_reached(spark):
    stock = jobs.shelves(_catalogue(spark, 20_000)).cache()
    listeners = spark.range(3_000).select(F.col("id").alias("listener_id"), F.lit("pop").alias("genre"))
    seen = jobs.browse(listeners, stock, 0, 1, seed=1)
    assert seen.select("uri").distinct().count() == 20_000
    everything = jobs.browse(listeners.limit(1), stock, 0, 10_000, seed=1)
    assert everything.count() == everything.select("uri").distinct().count() == 20_000
    stock.unpersist()


def test_picky_listeners_get_full_playlists_from_a_large_genre(spark, monkeypatch):
    stock = jobs.shelves(_catalogue(spark, 20_000)).cache()
    liked = F.pmod(F.xxhash64("uri", F.lit(5)), F.lit(200)) == 0  # one track in 200
    monkeypatch.setattr(jobs.listener_models, "score", lambda params, tracks, by: tracks.withColumns(
        {"prediction": liked.cast("int"), "probability": F.lit(1.0)}))
    listeners = spark.range(20).select(F.col("id").alias("listener_id"), F.lit("pop").alias("genre"))
    n_liked = stock.where(liked).count()
    for wanted in (10, 1_000):
        found = jobs.liked_tracks(None, listeners, stock, wanted, seed=1).groupBy("listener_id").agg(
            F.count("*").alias("n"), F.countDistinct("uri").alias("distinct")).collect()
        assert len(found) == 20 and all(min(wanted, n_liked) <= r.n == r.distinct <= n_liked for r in found)
    stock.unpersist()


def test_joins_split_a_hot_track_and_a_hot_shelf(skew_session, scratch_dir):
    spark = skew_session
    jobs.shelves(_catalogue(spark, 400), per_shelf=20).write.parquet(f"{scratch_dir}/stock")
    stock = spark.read.parquet(f"{scratch_dir}/stock")
    # Many listeners whose start is the same shelf.
    start = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(20))
    spark.range(3_000_000).where((start == 3) | (F.col("id") % 40 == 0)).select(
        F.col("id").alias("listener_id"), F.lit("pop").alias("genre")).write.parquet(f"{scratch_dir}/listeners")
    seen = jobs.browse(spark.read.parquet(f"{scratch_dir}/listeners"), stock, 0, 1, seed=1)
    counted = seen.agg(F.count("*"), F.max(F.hash("listener_id", "uri")))
    counted.collect()
    assert "skew=true" in counted._jdf.queryExecution().executedPlan().toString()

    audio = _catalogue(spark, 5_000).withColumnRenamed("uri", "track_id").select("track_id", *MODEL_FEATURES)
    audio.write.parquet(f"{scratch_dir}/audio")
    # Every listener's most-played track is the same one.
    hot = skewed_plays(spark).withColumn("listener_id", F.col("ms_played") + F.monotonically_increasing_id() % 60_000)
    labelled = jobs.listener_training(hot, spark.read.parquet(f"{scratch_dir}/audio"), 1).agg(F.max(F.hash("*")))
    labelled.collect()
    assert "skew=true" in labelled._jdf.queryExecution().executedPlan().toString()
