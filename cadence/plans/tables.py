"""Loading the input tables of a job from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.sources import read_table


def plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play-history rows (one row per play, as exported)."""
    return read_table(spark, tables_dir, "plays")


def artist_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist search responses, one row per hit."""
    return read_table(spark, tables_dir, "artist_hits")


def track_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audio-feature lookup responses, one row per fetch."""
    return read_table(spark, tables_dir, "track_features")


def track_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audio-analysis lookup responses, one row per track id (copies possible)."""
    return read_table(spark, tables_dir, "track_analysis")


def catalog_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searchable catalogue items (tracks, albums, artists)."""
    return read_table(spark, tables_dir, "catalog_items")
