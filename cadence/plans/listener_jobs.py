"""Jobs over the whole history: listener, artist, track, calendar and sketch statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import track_key
from cadence.operators import listening, recommend, sequences, sketches
from cadence.operators.popularity import ARTIST, KEY, drop_unnamed_plays, play_counts
from cadence.plans import lookup_jobs, tables
from cadence.session import run_dir
from cadence.sources import write_parquet_table

# Audio fields summarised by the quartile job.
QUARTILE_FEATURES = ["danceability", "energy", "speechiness", "acousticness", "instrumentalness",
                     "liveness", "valence", "loudness", "tempo"]


def _genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_jobs.reduced_genres(spark, tables_dir)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_jobs.reduced_features(spark, tables_dir)


def genre_mix_by_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's plays per genre and each genre's share of them."""
    return listening.genre_mix_by_listener(tables.plays(spark, tables_dir), _genres(spark, tables_dir))


def listener_audio_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's average audio character."""
    return listening.listener_audio_profile(tables.plays(spark, tables_dir),
                                            _features(spark, tables_dir))


def yearly_feature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average audio character of the plays of each year."""
    return listening.yearly_feature_trend(tables.plays(spark, tables_dir), _features(spark, tables_dir))


def artist_listener_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist: plays, distinct listeners, first year played."""
    return listening.artist_listener_reach(tables.plays(spark, tables_dir))


def listener_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener and year: plays, tracks, artists, time played."""
    return listening.listener_year_summary(tables.plays(spark, tables_dir))


def top_tracks_per_listener(spark: SparkSession, tables_dir: str, topn: int = 10) -> DataFrame:
    """Each listener's most-played tracks."""
    return listening.top_tracks_per_listener(tables.plays(spark, tables_dir), topn)


def top_artists_per_listener_year(spark: SparkSession, tables_dir: str, topn: int = 5) -> DataFrame:
    """Each listener's most-played artists per year."""
    return listening.top_artists_per_listener_year(tables.plays(spark, tables_dir), topn)


def rerelease_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track keys played under more than one track id."""
    return listening.rerelease_groups(tables.plays(spark, tables_dir))


def key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track keys formed by more than one title and artist pair."""
    return listening.key_collisions(tables.plays(spark, tables_dir))


def new_tracks_by_listener_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks each listener heard for the first time, per year."""
    return listening.new_tracks_by_listener_year(tables.plays(spark, tables_dir))


def track_play_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track id: first and last play, plays, listeners."""
    return listening.track_play_span(tables.plays(spark, tables_dir))


def genre_plays_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and listeners per genre and year."""
    return listening.genre_plays_by_year(tables.plays(spark, tables_dir), _genres(spark, tables_dir))


def late_play_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of play: plays, late plays, longest logging delay."""
    return listening.late_play_report(tables.plays(spark, tables_dir))


def approx_distinct_listeners_per_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listeners per artist from mergeable HLL sketches."""
    named = drop_unnamed_plays(tables.plays(spark, tables_dir)).where(F.col(ARTIST).isNotNull())
    estimate = sketches.approx_distinct(named.withColumnRenamed(ARTIST, "artist"), "artist",
                                        "listener_id", name="listeners")
    return estimate.select("artist", F.col("listeners").cast("long").alias("listeners"))


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each audio feature over the current features of all tracks."""
    return sketches.approx_quartiles(_features(spark, tables_dir), QUARTILE_FEATURES)


def heavy_hitter_tracks(spark: SparkSession, tables_dir: str, fraction: float = 0.01) -> DataFrame:
    """Track keys each holding at least ``fraction`` of all named plays, with estimated plays."""
    named = drop_unnamed_plays(tables.plays(spark, tables_dir)).select(track_key().alias(KEY))
    return sketches.heavy_hitters(named, KEY, fraction, name="est_plays")


def skip_rate_by_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track key: how often its plays were skipped, among plays with a known skip flag."""
    return listening.skip_rate_by_track(tables.plays(spark, tables_dir))


def listening_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, listeners and time played per UTC hour of day."""
    return listening.listening_by_hour(tables.plays(spark, tables_dir))


def listening_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Every listener's sessions: when each began and ended, and how much was played."""
    return sequences.listening_sessions(tables.plays(spark, tables_dir), gap_minutes)


def up_next(spark: SparkSession, tables_dir: str, topn: int = 10, gap_minutes: int = 30) -> DataFrame:
    """The tracks that listeners most often play right after each track."""
    return sequences.next_tracks(tables.plays(spark, tables_dir), topn, gap_minutes)


def recommend_from_listeners(spark: SparkSession, tables_dir: str, num_songs: int = 10) -> DataFrame:
    """For every listener, tracks that they never played but listeners with similar taste do.

    The rated plays are written once; fitting and ranking read them many times.
    """
    counts = play_counts(tables.plays(spark, tables_dir), by=["listener_id"])
    rated = recommend.rate_plays(counts)
    path = write_parquet_table(rated, run_dir(spark, "rated_plays"))
    return recommend.recommend_unplayed(spark.read.schema(rated.schema).parquet(path), num_songs)
