"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

INPUT_TABLES = ["plays", "artist_hits", "track_features", "track_analysis", "catalog_items"]


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _order(row):
    # Numbers with decimals come last and rounded, so that tiny differences do not change the order.
    exact = [repr(v) for v in row if not isinstance(v, float)]
    return exact, [round(v, 4) for v in row if isinstance(v, float)]


def _close(a, b) -> bool:
    """Equal, but for a millionth in numbers with decimals."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=1e-6)
    return a == b


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, tables_dir: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_rows, d_rows = (sorted((tuple(normalize(v) for v in r) for r in rows), key=_order) for rows in (s_rows, d_rows))
    differ = [pair for pair in zip(s_rows, d_rows) if not _close(*pair)]
    if len(s_rows) != len(d_rows) or differ:
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; first pairs (Spark, DuckDB) that differ: {differ[:5]}")
    return len(s_rows)
