"""Table sources and sinks.

* Parquet tables are read with their declared schema, so column pruning and
  filter pushdown reach the scan.  A file that lacks a declared column, or holds
  it with another type, fails.
* History exports (JSON arrays, one file per export) are read with the
  declared plays schema in ``FAILFAST`` mode: a malformed file raises instead of
  turning into rows of nulls that a later null filter would silently drop.
* Delimited text is written and read with settings that make the round trip
  lossless for names with commas, quotes, line breaks, edge spaces, Unicode or
  the literal texts ``NA`` and ``null``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.schemas import PLAYS, TABLES
from cadence.session import table_path
from cadence.sources.files import require_columns

# Microsecond timestamps with an explicit offset, so text keeps full precision.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Options shared by the CSV writer and reader: RFC 4180 quoting (a quote inside
# a value is doubled), no trimming of edge spaces, and only the empty field
# standing for null so texts such as NA or null stay texts.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_TEXT_FORMAT,
    "encoding": "UTF-8",
}


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read the named Parquet table of a folder of tables with its declared schema."""
    declared = schema or TABLES[name]
    require_columns(spark, table_path(tables_dir, name), declared.names)
    return (spark.read.schema(declared)
            .option("ignoreCorruptFiles", "false")
            .parquet(table_path(tables_dir, name)))


def read_history_files(spark: SparkSession, paths: str | Sequence[str],
                       file_format: str = "json", field_names: Mapping[str, str] | None = None,
                       listener_id: int | None = None, account_folders: bool = False) -> DataFrame:
    """Read play-history export files with the declared plays schema.

    ``field_names`` maps an export's own field names to those of the schema (for
    example the name a service gives to the track's URI).  ``listener_id`` is the
    account the files belong to, for exports that don't say; with ``account_folders``
    it is the name of the folder that holds the file (``123`` or ``listener_id=123``), at
    any depth below the paths.  A play without a ``source_file`` gets the name of the file
    it came from.

    ``json``: each file is a (possibly pretty-printed) JSON array of plays, so
    ``multiLine`` is required; such files are not splittable and parallelism
    comes from the number of files.  ``FAILFAST`` makes a malformed file raise.
    ``parquet``: columnar exports.  Every file becomes part of one table
    (UNION ALL semantics: a play present in two files is kept twice).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    own = {ours: theirs for theirs, ours in (field_names or {}).items()}
    unknown = own.keys() - set(PLAYS.names)
    if unknown:
        raise ValueError(f"not fields of a play: {sorted(unknown)}")
    fields = T.StructType([T.StructField(own.get(f.name, f.name), f.dataType) for f in PLAYS.fields])
    reader = spark.read.schema(fields).option("ignoreCorruptFiles", "false")
    account = F.lit(listener_id)
    if account_folders:
        reader = reader.option("recursiveFileLookup", "true")
        account = F.regexp_extract("_metadata.file_path", "([^/=]+)/[^/]+$", 1)
    if file_format == "json":
        plays = reader.option("multiLine", "true").option("mode", "FAILFAST").json(paths)
    elif file_format == "parquet":
        for path in paths:
            require_columns(spark, path, [n for n in fields.names if n not in ("source_file", "listener_id")])
        plays = reader.parquet(*paths)
    else:
        raise ValueError(f"unsupported history format: {file_format!r}")
    filled = {"source_file": F.coalesce("source_file", F.col("_metadata.file_name")),
              "listener_id": F.coalesce("listener_id", account.cast("long"))}
    return plays.select(*[filled.get(name, F.col(own.get(name, name))).alias(name) for name in PLAYS.names])


def write_parquet_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                        mode: str = "errorifexists") -> str:
    """Write a Parquet table, optionally one folder per value of ``partition_by``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv_table(df: DataFrame, path: str, mode: str = "errorifexists",
                    partition_by: Sequence[str] = ()) -> str:
    """Write comma-separated text with one header line per file and no row index.

    ``partition_by`` writes one folder per value (for example one per year).
    """
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read text written by :func:`write_csv_table` back with declared types.

    ``multiLine`` lets quoted values span lines; ``FAILFAST`` rejects a row that
    does not fit the schema instead of nulling it.
    """
    return (spark.read.schema(schema)
            .options(**CSV_OPTIONS)
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .csv(path))
