"""Jobs that compute the chart tables and feature profiles of the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import charts
from cadence.plans import label_jobs, lookup_jobs
from cadence.schemas import PROFILE_FEATURES

KEY = "track_artist"
TITLE = "master_metadata_track_name"
ARTIST = "master_metadata_album_artist_name"
COUNT = "track_listen_count"


def track_chart(spark: SparkSession, tables_dir: str, topn: int = 10, extra: int = 2) -> DataFrame:
    """The most-played tracks of the training table, ``topn + extra`` rows."""
    training = lookup_jobs.written_training_table(spark, tables_dir)
    return charts.top_tracks(training, topn, extra).select("rank", KEY, TITLE, ARTIST, COUNT)


def title_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar heights of the top-tracks chart: rows sharing a title averaged."""
    return charts.title_bars(track_chart(spark, tables_dir))


def artist_chart(spark: SparkSession, tables_dir: str, topn: int = 10) -> DataFrame:
    """Artists of the training table ranked by summed play counts."""
    training = lookup_jobs.written_training_table(spark, tables_dir)
    return charts.top_by(training, ARTIST, topn, name="artist").select(
        "rank", "artist", "total_listen_count")


def genre_chart(spark: SparkSession, tables_dir: str, topn: int = 10) -> DataFrame:
    """Genres of the training table ranked by summed play counts."""
    training = lookup_jobs.written_training_table(spark, tables_dir)
    return charts.top_by(training, "genre", topn).select("rank", "genre", "total_listen_count")


def minmax_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen profile features of the training table rescaled to [0, 1]."""
    training = lookup_jobs.written_training_table(spark, tables_dir)
    return charts.minmax_normalize(training, PROFILE_FEATURES, keep=[KEY, "popularity"])


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of each rescaled profile feature."""
    return charts.feature_stats(minmax_normalize(spark, tables_dir), PROFILE_FEATURES)


def feature_profile_by_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature profile separately for popular and unpopular tracks.

    Rescaling uses the whole table, before grouping.
    """
    return charts.feature_stats(minmax_normalize(spark, tables_dir), PROFILE_FEATURES,
                                by=["popularity"])


def track_chart_by_year(spark: SparkSession, tables_dir: str, topn: int = 10,
                        extra: int = 2) -> DataFrame:
    """The top-tracks chart of each year, from that year's labelled tracks."""
    labelled = label_jobs.label_popularity_by_year(spark, tables_dir, topn=10)
    return charts.top_tracks(labelled, topn, extra, by=["year"]).select(
        "year", "rank", KEY, TITLE, COUNT)


def top_artists_by_year(spark: SparkSession, tables_dir: str, topn: int = 10) -> DataFrame:
    """The top-artists chart of each year, from that year's labelled tracks."""
    labelled = label_jobs.label_popularity_by_year(spark, tables_dir, topn=10)
    return charts.top_by(labelled, ARTIST, topn, by=["year"], name="artist").select(
        "year", "rank", "artist", "total_listen_count")
