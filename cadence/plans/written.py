"""Tables written once per session and read by later jobs.

Several jobs start from the same derived table (the labelled tracks, the
training table).  The first job that needs one writes it to the shared folder;
later jobs in the same session read the written table instead of recomputing
the history scan and enrichment.  A table is written anew when any input file
has been added, removed or changed since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cadence.schemas import TABLES
from cadence.session import run_dir, table_path
from cadence.sources import write_parquet_table
from cadence.sources.files import data_files

_PATHS: dict[tuple[str, str, str], tuple[tuple, str]] = {}


def input_state(spark: SparkSession, tables_dir: str) -> tuple:
    """Path, size and modification time of every file of the input tables."""
    return tuple(f for name in TABLES for f in data_files(spark, table_path(tables_dir, name)))


def once(spark: SparkSession, tables_dir: str, name: str,
         build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` for the present input files, written on first use in this session."""
    key, state = (spark.sparkContext.applicationId, tables_dir, name), input_state(spark, tables_dir)
    if _PATHS.get(key, (None,))[0] != state:
        _PATHS[key] = state, write_parquet_table(build(), run_dir(spark, name))
    return spark.read.parquet(_PATHS[key][1])
