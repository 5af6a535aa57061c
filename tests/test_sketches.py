"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadence.operators import sketches
from cadence.plans import listener_jobs
from compare import duckdb_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_distinct_listeners_within_tolerance(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = {r.artist: r.listeners
           for r in listener_jobs.approx_distinct_listeners_per_artist(spark, tables_dir).collect()}
    _, exact = duckdb_rows(tables_dir, """
        SELECT master_metadata_album_artist_name, count(DISTINCT listener_id) FROM plays
        WHERE master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL
        GROUP BY 1""")
    assert set(got) == {a for a, _ in exact}
    for artist, n in exact:
        if n <= 10:
            assert got[artist] == n
        else:
            assert abs(got[artist] - n) <= 0.1 * n


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_quartiles_rank_error(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = {r.feature: r for r in listener_jobs.approx_feature_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(listener_jobs.QUARTILE_FEATURES)
    for feature in listener_jobs.QUARTILE_FEATURES:
        _, rows = duckdb_rows(tables_dir, f"""
            WITH l AS (SELECT track_id, max(fetched_at) AS f FROM track_features GROUP BY 1)
            SELECT DISTINCT t.track_id, t.audio_features.{feature} FROM track_features t
            JOIN l ON l.track_id = t.track_id AND l.f = t.fetched_at""")
        values = sorted(v for _, v in rows if v is not None)
        n = len(values)
        for prob, q in [(0.25, got[feature].q25), (0.5, got[feature].q50), (0.75, got[feature].q75)]:
            below = sum(v < q for v in values)
            at_most = sum(v <= q for v in values)
            target = prob * n
            # Some rank in [below + 1, at_most] must be within 1% of n of the target rank.
            assert below + 1 - 0.01 * n <= target + 1 and at_most + 0.01 * n >= target - 1


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_heavy_hitters_bounds(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = {r.track_artist: r.est_plays for r in listener_jobs.heavy_hitter_tracks(spark, tables_dir).collect()}
    _, counts = duckdb_rows(tables_dir, """
        SELECT master_metadata_track_name || ' - ' || master_metadata_album_artist_name, count(*)
        FROM plays WHERE master_metadata_track_name IS NOT NULL GROUP BY 1""")
    n = sum(c for _, c in counts)
    exact = {k: c for k, c in counts if k is not None}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_heavy_hitters_with_truncated_summaries(spark):
    # Many partitions, each with far more distinct keys than counters, plus one
    # key holding a third of the rows: the summaries must truncate and still
    # find the hot key within the error bound.
    rows = spark.range(0, 60_000, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
         .when(F.col("id") % 7 == 1, F.lit("warm"))
         .otherwise(F.concat(F.lit("k"), (F.col("id") % 5000).cast("string"))).alias("key"))
    got = {r.key: r.estimate for r in sketches.heavy_hitters(rows, "key", 0.01, counters=50).collect()}
    exact = {r.key: r["count"] for r in rows.groupBy("key").count().collect()}
    n = 60_000
    bound = n / 51
    assert "hot" in got and "warm" in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= bound / 2 + 1
        assert exact[key] >= 0.01 * n - bound
