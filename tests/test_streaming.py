"""Streaming jobs: restarts neither lose nor repeat rows; results match the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cadence.operators import popularity
from cadence.plans import stream_jobs
from cadence.schemas import PLAYS
from cadence.streaming import plays as streams
from compare import normalize, duckdb_rows


def _land(spark, source, landing, files):
    """Write each group of plays as one export file into the landing folder."""
    for name, part in files:
        part.coalesce(1).write.mode("overwrite").parquet(f"{landing}/staging/{name}")
        staged = [f for f in os.listdir(f"{landing}/staging/{name}") if f.endswith(".parquet")]
        os.replace(f"{landing}/staging/{name}/{staged[0]}", f"{landing}/in/{name}.parquet")


@pytest.fixture()
def landing(scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    return scratch_dir


def _split_plays(spark, data_root, parts=4):
    plays = spark.read.schema(PLAYS).parquet(f"{data_root}/odd/plays.parquet")
    bucket = F.pmod(F.xxhash64("source_file"), F.lit(parts))
    return plays, [(f"export_{i}", plays.where(bucket == i)) for i in range(parts)]


def test_ingest_survives_restarts(spark, data_root, landing):
    plays, parts = _split_plays(spark, data_root)
    out, ck = f"{landing}/clean", f"{landing}/ck"
    for i in range(len(parts)):
        _land(spark, plays, landing, parts[i:i + 1])
        stream = streams.read_play_stream(spark, f"{landing}/in", max_files_per_trigger=1)
        streams.ingest(stream, out, ck)
    # A restart with nothing new must not repeat anything.
    streams.ingest(streams.read_play_stream(spark, f"{landing}/in"), out, ck)
    got = spark.read.parquet(out)
    expected = plays.where(F.col("master_metadata_track_name").isNotNull()).select(*streams.CLEAN_COLUMNS)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_running_counts_survive_restarts(spark, data_root, landing):
    plays, parts = _split_plays(spark, data_root)
    out, ck = f"{landing}/counts", f"{landing}/ck"
    for i in range(0, len(parts), 2):
        _land(spark, plays, landing, parts[i:i + 2])
        streams.track_counts(streams.read_play_stream(spark, f"{landing}/in", max_files_per_trigger=1),
                             out, ck)
    got = streams.current_counts(spark, out, [popularity.KEY]).withColumnRenamed(
        "plays", popularity.COUNT)
    expected = popularity.play_counts(plays)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_dedupe_keeps_one_row_per_play(spark, data_root):
    tables_dir = f"{data_root}/odd"
    got = stream_jobs.stream_dedupe_plays(spark, tables_dir).collect()
    _, copies = duckdb_rows(tables_dir, """
        SELECT listener_id, ts, track_uri, master_metadata_track_name, ms_played,
               list(master_metadata_album_artist_name) FROM plays
        WHERE master_metadata_track_name IS NOT NULL AND ts IS NOT NULL
        GROUP BY 1, 2, 3, 4, 5""")
    artists = {tuple(normalize(v) for v in r[:5]): r[5] for r in copies}
    keys = [tuple(normalize(v) for v in r[:5]) for r in got]
    assert len(keys) == len(set(keys)) == len(artists)
    for r, key in zip(got, keys):
        assert key in artists
        assert r.master_metadata_album_artist_name in artists[key]


IN_TIME = """SELECT listener_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, count(*) FROM plays
    WHERE master_metadata_track_name IS NOT NULL AND ts IS NOT NULL
      AND coalesce(CAST(make_timestamp(epoch_us(logged_at)) AS DATE), CAST(make_timestamp(epoch_us(ts)) AS DATE))
          - CAST(make_timestamp(epoch_us(ts)) AS DATE) <= 2
    GROUP BY 1, 2"""


def _rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def test_daily_plays_drop_only_plays_logged_after_their_day_closed(spark, data_root):
    tables_dir = f"{data_root}/odd"
    got = _rows(stream_jobs.stream_daily_plays(spark, tables_dir))
    _, expected = duckdb_rows(tables_dir, IN_TIME)
    assert got == sorted((tuple(normalize(v) for v in r) for r in expected), key=repr)
    _, every = duckdb_rows(tables_dir, IN_TIME.replace("<= 2", "< 100000"))
    assert sum(r[2] for r in got) < sum(r[2] for r in every)  # some plays are late


@pytest.mark.parametrize("name", ["ingest_history", "enrich_plays", "play_counts", "dedupe_plays",
                                  "daily_plays", "top_tracks_per_listener"])
def test_streams_read_a_folder_of_part_files_in_several_batches(spark, data_root, scratch_dir, name):
    source = f"{data_root}/odd"
    plays = spark.read.schema(PLAYS).parquet(f"{source}/plays.parquet")
    # One listener's plays lie in one part file, so the files differ in their latest day.
    plays.repartition(5, "listener_id").write.parquet(f"{scratch_dir}/plays.parquet")
    for table in ("artist_hits", "track_features"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{scratch_dir}/{table}.parquet")
    job = getattr(stream_jobs, f"stream_{name}")
    one, several = job(spark, source), job(spark, scratch_dir, files_per_batch=1)
    if name == "dedupe_plays":  # any copy's artist may stay
        one, several = one.select(*streams.PLAY_IDENTITY), several.select(*streams.PLAY_IDENTITY)
    assert _rows(one) == _rows(several)


def test_dedupe_drops_copies_resent_after_a_restart(spark, data_root, landing):
    plays = spark.read.schema(PLAYS).parquet(f"{data_root}/odd/plays.parquet")
    named = plays.where(F.col("master_metadata_track_name").isNotNull() & F.col("ts").isNotNull())
    first = named.where(F.pmod(F.xxhash64("source_file"), F.lit(2)) == 0)
    # A resent copy of the first file's plays, arriving later from another file.
    resent = first.withColumn("source_file", F.concat(F.col("source_file"), F.lit("_resend")))
    out, ck = f"{landing}/plays", f"{landing}/ck"
    _land(spark, plays, landing, [("first", first)])
    streams.dedupe(streams.read_play_stream(spark, f"{landing}/in"), out, ck)
    _land(spark, plays, landing, [("resent", resent), ("rest", named)])
    streams.dedupe(streams.read_play_stream(spark, f"{landing}/in", max_files_per_trigger=1), out, ck)
    got = spark.read.parquet(out)
    keys = got.select(*streams.PLAY_IDENTITY)
    assert keys.count() == keys.distinct().count() == named.select(*streams.PLAY_IDENTITY).distinct().count()


@pytest.mark.parametrize("compact_every", [2, 3])
def test_running_counts_compact_into_snapshots(spark, data_root, landing, compact_every):
    plays, parts = _split_plays(spark, data_root)
    out, ck = f"{landing}/counts", f"{landing}/ck"
    for i in range(0, len(parts), 2):
        _land(spark, plays, landing, parts[i:i + 2])
        streams.track_counts(streams.read_play_stream(spark, f"{landing}/in", max_files_per_trigger=1),
                             out, ck, compact_every=compact_every)
    # Four one-file batches: snapshots after every compact_every batches, later changes on top.
    snapshots = sorted(os.listdir(f"{out}/snapshots"))
    assert snapshots == [f"upto={n}" for n in range(compact_every - 1, 4, compact_every)]
    got = streams.current_counts(spark, out, [popularity.KEY]).withColumnRenamed(
        "plays", popularity.COUNT)
    expected = popularity.play_counts(plays)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
