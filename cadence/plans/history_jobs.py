"""Jobs that load, split, export and profile the play history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators import history
from cadence.plans import tables
from cadence.schemas import EXPORT_FIELD_NAMES, PLAYS
from cadence.session import run_dir
from cadence.sources import read_csv_table, write_csv_table, write_parquet_table

# Columns of the delimited-text export of the history.
EXPORT_COLUMNS = ["ts", "listener_id", "master_metadata_track_name",
                  "master_metadata_album_artist_name", "track_uri"]


def ingest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export files into one clean table of named plays and write it."""
    clean = history.clean_plays(tables.plays(spark, tables_dir))
    path = write_parquet_table(clean, run_dir(spark, "clean_plays"))
    return spark.read.schema(clean.schema).parquet(path)


def import_raw_exports(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Load untouched export files, one folder per account named by its id, into a clean table of plays.

    The result has the columns and rows of :func:`ingest_history`.  A file that can't be read fails.
    """
    clean = history.load_history(spark, exports_dir, field_names=EXPORT_FIELD_NAMES, account_folders=True)
    path = write_parquet_table(clean, run_dir(spark, "imported_plays"))
    return spark.read.schema(clean.schema).parquet(path)


def ingest_history_by_year(spark: SparkSession, tables_dir: str, file_format: str = "parquet") -> DataFrame:
    """Split named plays by UTC calendar year, one folder per year with every input field.

    The ``rebalance`` hint lets adaptive execution cut a large year into several
    evenly sized write tasks and merge small ones, so the output has neither one
    huge file per year nor one file per input task and year.  ``file_format``
    is ``parquet`` or ``csv`` (delimited text with a header, as spreadsheets read).
    """
    yearly = history.plays_by_year(tables.plays(spark, tables_dir)).hint("rebalance", "year")
    schema = T.StructType([*PLAYS.fields, T.StructField("year", T.IntegerType())])
    folder = run_dir(spark, "plays_by_year")
    if file_format == "csv":
        write_csv_table(yearly, folder, partition_by=["year"])
        return read_csv_table(spark, folder, schema)
    write_parquet_table(yearly, folder, partition_by=["year"])
    return spark.read.schema(schema).parquet(folder)


def export_history_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean history as delimited text with a header and read it back."""
    clean = history.clean_plays(tables.plays(spark, tables_dir), EXPORT_COLUMNS)
    path = write_csv_table(clean, run_dir(spark, "history_csv"))
    return read_csv_table(spark, path, clean.schema)


def validate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file, row counts and counts of incomplete and repeated rows."""
    return history.validate_history(tables.plays(spark, tables_dir))


def plays_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named plays, listeners and tracks in each UTC calendar year."""
    return history.plays_per_year(tables.plays(spark, tables_dir))


def named_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named plays with every input column (lazy)."""
    return tables.plays(spark, tables_dir).where(F.col("master_metadata_track_name").isNotNull())
