"""Jobs that reduce the lookup tables and enrich tracks and plays with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import track_id
from cadence.operators import lookups
from cadence.operators.popularity import drop_unnamed_plays
from cadence.plans import label_jobs, tables, written
from cadence.schemas import AUDIO_FEATURE_FIELDS, TRAINING, TRAINING_COLUMNS
from cadence.session import run_dir
from cadence.sources import read_csv_table, write_csv_table, write_parquet_table

ARTIST = "master_metadata_album_artist_name"


def artist_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One genre per searched artist name."""
    return lookups.artist_genre(tables.artist_hits(spark, tables_dir))


def current_audio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest audio features per track id, one column per field."""
    current = lookups.current_audio_features(tables.track_features(spark, tables_dir))
    return current.select("track_id", "fetched_at", *AUDIO_FEATURE_FIELDS)


def analysis_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five analysis means per track id."""
    return lookups.analysis_means(tables.track_analysis(spark, tables_dir))


def reduced_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre per artist name (``query``, ``genre``), written once per session.

    Joins of plays to a written lookup shuffle both sides, which lets adaptive
    execution split the partition of an artist or track holding a large share
    of the plays; a lookup fed straight from its aggregate would not be
    re-shuffled and its hot partition could not be split.
    """
    return written.once(spark, tables_dir, "artist_genre",
                        lambda: lookups.artist_genre(tables.artist_hits(spark, tables_dir)))


def reduced_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current audio features per track id (with ``has_features``), written once per session."""
    return written.once(spark, tables_dir, "current_audio_features",
                        lambda: lookups.current_audio_features(tables.track_features(spark, tables_dir)))


def reduced_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis means per track id, written once per session."""
    return written.once(spark, tables_dir, "analysis_means", lambda: analysis_means(spark, tables_dir))


def reduced_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature fields and analysis means of tracks that have both, written once per session."""
    return written.once(spark, tables_dir, "track_audio", lambda: lookups.audio_columns(
        reduced_features(spark, tables_dir), reduced_means(spark, tables_dir)))


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled tracks (at most 500 rows), written once per session."""
    return written.once(spark, tables_dir, "labelled_tracks",
                        lambda: label_jobs.labelled_tracks(spark, tables_dir))


def attach_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled tracks with their artist's genre."""
    labelled = _labelled(spark, tables_dir)
    hits = lookups.only_keys(tables.artist_hits(spark, tables_dir), "query", labelled, ARTIST,
                             bounded=True)
    return lookups.attach_genre(labelled, lookups.artist_genre(hits))


def _narrowed_audio(spark: SparkSession, tables_dir: str, tracks: DataFrame):
    ids = tracks.select(track_id("track_uri").alias("track_id"))
    feats = lookups.only_keys(tables.track_features(spark, tables_dir), "track_id", ids, "track_id",
                              bounded=True)
    analysis = lookups.only_keys(tables.track_analysis(spark, tables_dir), "track_id", ids,
                                 "track_id", bounded=True)
    return lookups.current_audio_features(feats), analysis


def attach_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled tracks with genre, track id, audio features and analysis means."""
    with_genre = attach_genre(spark, tables_dir)
    feats, analysis = _narrowed_audio(spark, tables_dir, with_genre)
    return lookups.attach_audio(with_genre, feats, lookups.analysis_means(analysis))


def missing_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled tracks whose audio lookups failed, and which one failed."""
    labelled = _labelled(spark, tables_dir)
    feats, analysis = _narrowed_audio(spark, tables_dir, labelled)
    return lookups.missing_audio(labelled, feats, analysis)


def pending_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist names and track ids of the history not yet covered by the lookups."""
    named = drop_unnamed_plays(tables.plays(spark, tables_dir))
    artists = (named.select(F.col(ARTIST).alias("lookup_key")).where(F.col("lookup_key").isNotNull())
               .distinct()
               .join(tables.artist_hits(spark, tables_dir).select(F.col("query").alias("lookup_key")),
                     "lookup_key", "left_anti"))
    ids = (named.select(track_id("track_uri").alias("lookup_key")).where(F.col("lookup_key").isNotNull())
           .distinct())
    featured = tables.track_features(spark, tables_dir).select(F.col("track_id").alias("lookup_key"))
    analysed = tables.track_analysis(spark, tables_dir).select(F.col("track_id").alias("lookup_key"))
    missing_tracks = (ids.join(featured, "lookup_key", "left_anti")
                      .unionByName(ids.join(analysed, "lookup_key", "left_anti")).distinct())
    return (artists.select(F.lit("artist").alias("kind"), "lookup_key")
            .unionByName(missing_tracks.select(F.lit("track").alias("kind"), "lookup_key")))


def build_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the training table, and write the list of failed audio lookups.

    Both outputs start from the labelled tracks, which are written once, so
    the history is scanned and counted a single time.
    """
    folder = run_dir(spark, "training")
    labelled = _labelled(spark, tables_dir)
    feats, analysis = _narrowed_audio(spark, tables_dir, labelled)
    write_parquet_table(lookups.missing_audio(labelled, feats, analysis), f"{folder}/missing_audio")
    path = write_parquet_table(_training(spark, tables_dir, labelled), f"{folder}/training_table")
    return spark.read.schema(TRAINING).parquet(path)


def _training(spark: SparkSession, tables_dir: str, labelled: DataFrame) -> DataFrame:
    return lookups.training_table(labelled, tables.artist_hits(spark, tables_dir),
                                  tables.track_features(spark, tables_dir),
                                  tables.track_analysis(spark, tables_dir),
                                  bounded=True).select(*TRAINING_COLUMNS)


def written_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table, written once per session and read by the chart and model jobs."""
    return written.once(spark, tables_dir, "training_table",
                        lambda: _training(spark, tables_dir, _labelled(spark, tables_dir)))


def training_table_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the training table as delimited text with a header and read it back typed."""
    training = build_training_table(spark, tables_dir)
    path = write_csv_table(training, run_dir(spark, "training_csv"))
    return read_csv_table(spark, path, TRAINING)


def enrich_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named play with its artist's genre and its track's current audio features; written.

    Both lookups are unbounded (they grow with artists and tracks), so no
    broadcast is forced: adaptive execution broadcasts a side it measures as
    small and otherwise splits the partitions of hot tracks in the sort-merge
    join (the lookups are read from written tables so both sides are shuffled),
    keeping the row count exact however skewed the plays are.
    """
    enriched = enriched_plays(spark, tables_dir)
    path = write_parquet_table(enriched, run_dir(spark, "enriched_plays"))
    return spark.read.schema(enriched.schema).parquet(path)


def enriched_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named plays joined to the written genre and feature lookups (lazy)."""
    plays = drop_unnamed_plays(tables.plays(spark, tables_dir))
    return lookups.enrich_plays(plays, reduced_genres(spark, tables_dir),
                                reduced_features(spark, tables_dir))
