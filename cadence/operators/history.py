"""Cleaning, projecting and profiling the play history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import track_key, utc_year
from cadence.operators.popularity import ARTIST, TITLE, drop_unnamed_plays
from cadence.sources import read_history_files

# Fields of a clean play that the later jobs use.
CLEAN_PLAY_COLUMNS = ["ts", "listener_id", TITLE, ARTIST, "track_uri", "source_file"]


def clean_plays(plays: DataFrame, columns: Sequence[str] = CLEAN_PLAY_COLUMNS) -> DataFrame:
    """Named plays, projected to ``columns``; values unchanged, repeats kept."""
    return drop_unnamed_plays(plays).select(*columns)


def with_year(plays: DataFrame, column: str = "year") -> DataFrame:
    """Add the UTC calendar year of ``ts``."""
    return plays.withColumn(column, utc_year("ts"))


def plays_by_year(plays: DataFrame) -> DataFrame:
    """Named plays with a timestamp, every input column kept, plus ``year``.

    One group per calendar year across all export files.
    """
    return with_year(drop_unnamed_plays(plays).where(F.col("ts").isNotNull()))


def load_history(spark: SparkSession, paths: str | Sequence[str], file_format: str = "json",
                 by_year: bool = False, columns: Sequence[str] | None = CLEAN_PLAY_COLUMNS,
                 **export) -> DataFrame:
    """Read export files and return the clean plays, optionally with their UTC ``year``.

    All files form one table (a year spread over several files is one group).
    With ``by_year`` plays without a timestamp are dropped, since they have no
    year.  ``columns=None`` keeps every input field.  ``export`` describes the files
    (``field_names``, ``listener_id``, ``account_folders``), see :func:`cadence.sources.read_history_files`.
    """
    plays = read_history_files(spark, paths, file_format, **export)
    clean = plays_by_year(plays) if by_year else drop_unnamed_plays(plays)
    if columns is not None:
        clean = clean.select(*columns, *(["year"] if by_year else []))
    return clean


def validate_history(plays: DataFrame) -> DataFrame:
    """Per export file: rows, incomplete rows by kind, and repeated rows.

    Repeats are counted as rows minus distinct rows within the file (all
    columns compared, nulls equal).  Two aggregations: the first groups
    identical rows by file and a 128-bit digest, so whole rows never cross the
    network, the second sums per file.  Hashes skip nulls, so the digest also
    covers which columns are null.
    """
    named = F.col(TITLE).isNotNull()
    flags = {
        "no_track_name": F.col(TITLE).isNull(),
        "no_artist": named & F.col(ARTIST).isNull(),
        "no_uri": named & F.col("track_uri").isNull(),
        "no_ts": F.col("ts").isNull(),
    }
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in plays.columns])
    digest = [F.xxhash64(F.lit(half), nulls, *columns).alias(f"digest_{half}")
              for half, columns in enumerate([plays.columns, plays.columns[::-1]])]
    copies = plays.groupBy("source_file", *digest).agg(
        F.count(F.lit(1)).alias("copies"), *[F.max(flag).alias(name) for name, flag in flags.items()])
    per_file = copies.groupBy("source_file").agg(
        F.sum("copies").alias("rows"),
        *[F.sum(F.when(F.col(name), F.col("copies")).otherwise(F.lit(0))).alias(name) for name in flags],
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"))
    return per_file.select("source_file", *[F.col(c).cast("long").alias(c) for c in
                                            ["rows", *flags, "repeated_rows"]])


def plays_per_year(plays: DataFrame) -> DataFrame:
    """Per UTC year: named plays, distinct listeners and distinct track keys."""
    yearly = plays_by_year(plays)
    return (yearly.groupBy("year")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.countDistinct("listener_id").alias("listeners"),
                 F.countDistinct(track_key()).alias("tracks")))
