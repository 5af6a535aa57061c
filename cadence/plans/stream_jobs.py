"""Streaming jobs run over the plays table of a folder of tables until caught up.

Each job treats the folder's plays file as the landing folder's content,
processes everything available (``availableNow``), and returns the table its
sink holds afterwards.  Checkpoints and outputs go to a fresh folder in the
shared folder; pointing a job at an existing checkpoint resumes it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators.popularity import KEY
from cadence.plans import lookup_jobs
from cadence.schemas import PLAYS
from cadence.session import run_dir, table_path
from cadence.sources.files import require_columns
from cadence.streaming import plays as streams

FILES_PER_BATCH = 1_000


def _stream(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    # A pattern that matches only the plays table finds it as one file and as a folder of part files.
    plays = table_path(tables_dir, "plays")
    require_columns(spark, plays, PLAYS.names)
    return streams.read_play_stream(spark, f"{plays[:-1]}[{plays[-1]}]", file_glob="*",
                                    max_files_per_trigger=files_per_batch)


def stream_ingest_history(spark: SparkSession, tables_dir: str,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest the export files as a stream into the clean plays table."""
    folder = run_dir(spark, "stream_ingest")
    streams.ingest(_stream(spark, tables_dir, files_per_batch), f"{folder}/clean_plays", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/clean_plays").select(*streams.CLEAN_COLUMNS)


def stream_enrich_plays(spark: SparkSession, tables_dir: str,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Enrich plays with genre and current audio fields as they stream in."""
    folder = run_dir(spark, "stream_enrich")
    # The static side of a stream-static join is evaluated for every micro-batch,
    # so it reads the written reduced lookups instead of re-aggregating raw fetches.
    genres = lookup_jobs.reduced_genres(spark, tables_dir)
    feats = lookup_jobs.reduced_features(spark, tables_dir)
    streams.enrich_stream(_stream(spark, tables_dir, files_per_batch), genres, feats, f"{folder}/enriched",
                          f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/enriched")


def stream_play_counts(spark: SparkSession, tables_dir: str,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running play counts per track key."""
    folder = run_dir(spark, "stream_counts")
    streams.track_counts(_stream(spark, tables_dir, files_per_batch), f"{folder}/counts", f"{folder}/checkpoint")
    counts = streams.current_counts(spark, f"{folder}/counts", [KEY])
    return counts.withColumnRenamed("plays", "track_listen_count")


def stream_dedupe_plays(spark: SparkSession, tables_dir: str,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Distinct plays of the stream, copies and resent copies removed."""
    folder = run_dir(spark, "stream_dedupe")
    streams.dedupe(_stream(spark, tables_dir, files_per_batch), f"{folder}/plays", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/plays")


def stream_daily_plays(spark: SparkSession, tables_dir: str, lateness_days: int = 2,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Daily plays per listener; a play logged after its day has closed is dropped."""
    folder = run_dir(spark, "stream_daily")
    streams.daily_plays(_stream(spark, tables_dir, files_per_batch), f"{folder}/daily", f"{folder}/checkpoint", lateness_days)
    return streams.current_counts(spark, f"{folder}/daily", ["listener_id", "day"])


def stream_top_tracks_per_listener(spark: SparkSession, tables_dir: str, topn: int = 10,
                                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Each listener's most-played tracks from running per-listener counts."""
    folder = run_dir(spark, "stream_listener_counts")
    streams.listener_track_counts(_stream(spark, tables_dir, files_per_batch), f"{folder}/counts", f"{folder}/checkpoint")
    counts = streams.current_counts(spark, f"{folder}/counts", ["listener_id", KEY])
    return streams.top_tracks_from_counts(counts, topn)
