"""Jobs that count plays and label the most- and least-played tracks.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns a DataFrame.  Jobs whose output later jobs consume also
write it as a table in the shared folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import utc_year
from cadence.operators import popularity as pop
from cadence.plans import tables, written
from cadence.session import run_dir
from cadence.sources import write_parquet_table

# Labelled tracks per side for the training table: the 250 most- and 250
# least-played tracks.
TRAINING_TOPN = 250


def play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per track key over the whole history."""
    return pop.play_counts(tables.plays(spark, tables_dir))


def written_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per track key, written once per session and read back by joining jobs."""
    return written.once(spark, tables_dir, "play_counts",
                        lambda: pop.play_counts(tables.plays(spark, tables_dir)))


def listen_count_per_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named play with the total play count of its track key.

    The counts are read from their written table, so the join back to the plays
    is a shuffle of both sides whose hot-track partitions adaptive execution splits.
    """
    counts = written_play_counts(spark, tables_dir)
    return (pop.with_listen_count(tables.plays(spark, tables_dir), counts=counts)
            .select("ts", "listener_id", pop.TITLE, pop.ARTIST, "track_uri", pop.KEY, pop.COUNT))


def first_play_per_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest play of every track key."""
    return pop.first_play_per_track(tables.plays(spark, tables_dir))


def most_played_tracks(spark: SparkSession, tables_dir: str, topn: int = 10) -> DataFrame:
    """The ``topn`` most-played track keys, ranked."""
    counts = pop.play_counts(tables.plays(spark, tables_dir))
    return pop.most_played(counts, topn).select("rank", pop.KEY, pop.COUNT)


def least_played_tracks(spark: SparkSession, tables_dir: str, topn: int = 10) -> DataFrame:
    """The ``topn`` least-played track keys, ranked."""
    counts = pop.play_counts(tables.plays(spark, tables_dir))
    return pop.least_played(counts, topn).select("rank", pop.KEY, pop.COUNT)


def labelled_tracks(spark: SparkSession, tables_dir: str, topn: int = TRAINING_TOPN) -> DataFrame:
    """The labelled tracks of the whole history (lazy, not written)."""
    return pop.label_popularity(tables.plays(spark, tables_dir), topn)


def label_popularity(spark: SparkSession, tables_dir: str, topn: int = TRAINING_TOPN) -> DataFrame:
    """Label the history's most-played tracks 1 and least-played 0; write the table."""
    path = write_parquet_table(labelled_tracks(spark, tables_dir, topn),
                               run_dir(spark, "labelled_tracks"))
    return spark.read.parquet(path)


def plays_with_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named plays with a timestamp, with their UTC calendar year."""
    plays = tables.plays(spark, tables_dir)
    return (pop.drop_unnamed_plays(plays).where(F.col("ts").isNotNull())
            .withColumn("year", utc_year("ts")))


def label_popularity_by_year(spark: SparkSession, tables_dir: str, topn: int = 10) -> DataFrame:
    """Label the most- and least-played tracks of each calendar year separately."""
    labelled = pop.label_popularity(plays_with_year(spark, tables_dir), topn, by=["year"])
    return labelled.select("year", *labelled.columns[1:])


def label_popularity_by_listener(spark: SparkSession, tables_dir: str, topn: int = 10) -> DataFrame:
    """Label each listener's own most- and least-played tracks, all listeners in one job."""
    plays = tables.plays(spark, tables_dir)
    return pop.label_popularity(plays, topn, by=["listener_id"])
