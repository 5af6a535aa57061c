"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadence.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back.

    Later steps then start from the written rows: a lost executor costs no recomputation, and
    joins may split a large key's partition, since the rows carry no partitioning of their own.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
