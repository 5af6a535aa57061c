"""Reading tables and exports: missing columns fail, changed inputs are noticed, field names map."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from cadence.operators.history import load_history, validate_history
from cadence.plans import chart_jobs, history_jobs, label_jobs, lookup_jobs, model_jobs, stream_jobs
from cadence.schemas import PLAYS, TABLES

TITLE = "master_metadata_track_name"


def _copy(spark, source, target, tables=TABLES, mode="errorifexists"):
    for name in tables:
        spark.read.parquet(f"{source}/{name}.parquet").write.mode(mode).parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize("job", [history_jobs.ingest_history, stream_jobs.stream_ingest_history])
def test_a_file_without_a_declared_column_fails(spark, data_root, scratch_dir, job):
    plays = spark.read.parquet(f"{data_root}/odd/plays.parquet")
    plays.write.parquet(f"{scratch_dir}/plays.parquet")
    plays.drop(TITLE).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/plays.parquet")
    with pytest.raises(ValueError, match=TITLE):
        job(spark, scratch_dir).count()


def test_derived_tables_follow_their_inputs(spark, data_root, scratch_dir):
    _copy(spark, f"{data_root}/sf0.01", scratch_dir)
    jobs = [label_jobs.listen_count_per_play, lookup_jobs.enrich_plays, chart_jobs.track_chart,
            model_jobs.train_ensemble]
    before = [job(spark, scratch_dir).collect() for job in jobs]
    _copy(spark, f"{data_root}/sf0.1", scratch_dir, mode="append")
    after = [job(spark, scratch_dir).collect() for job in jobs]
    fresh = spark.read.parquet(f"{scratch_dir}/plays.parquet").where(f"{TITLE} is not null")
    counts = {r[0]: r[1] for r in fresh.groupBy(F.concat(
        TITLE, F.lit(" - "), "master_metadata_album_artist_name")).count().collect() if r[0] is not None}
    assert {r.track_artist: r.track_listen_count for r in after[0] if r.track_artist} == counts
    assert len(after[1]) == fresh.count()
    for old, new in zip(before[2:], after[2:]):
        assert old != new


def test_exports_with_other_field_names(spark, scratch_dir):
    # A made-up export whose field for the track's URI has another name.
    row = {"ts": "2023-05-01T10:00:00Z", TITLE: "Song", "master_metadata_album_artist_name": "Band",
           "service_uri": "lib:track:abc", "ms_played": 1000}
    with open(f"{scratch_dir}/history_1.json", "w", encoding="utf-8") as file:
        json.dump([row], file, indent=1)
    got = load_history(spark, f"{scratch_dir}/history_1.json", columns=None,
                       field_names={"service_uri": "track_uri"}, listener_id=7).collect()
    assert [(r.track_uri, r.source_file, r.listener_id) for r in got] == [("lib:track:abc", "history_1.json", 7)]


def test_repeated_rows_tell_null_places_and_microseconds_apart(spark):
    base = {f.name: None for f in PLAYS.fields} | {"source_file": "f.json", TITLE: "t"}
    at = dt.datetime(2023, 1, 1, 0, 0, 0, 1)
    rows = [base | {"episode_name": "x"}, base | {"episode_show_name": "x"}, base | {"episode_name": ""}, base,
            base | {"ts": at}, base | {"ts": at.replace(microsecond=2)}, base]
    result = validate_history(spark.createDataFrame([tuple(r.values()) for r in rows], PLAYS)).first()
    assert (result.rows, result.repeated_rows, result.no_ts) == (7, 1, 5)


def _write_export(folder, account, text):
    os.makedirs(f"{folder}/{account}", exist_ok=True)
    with open(f"{folder}/{account}/history.json", "w", encoding="utf-8") as file:
        file.write(text)


def test_untouched_exports_take_the_account_from_their_folder(spark, scratch_dir):
    # Made-up exports of two accounts, with the service's own field names.
    play = {"ts": "2023-05-01T10:00:00.123456Z", TITLE: " \"Song\",\n 'é' ", "master_metadata_album_artist_name": "",
            "spotify_track_uri": "lib:track:abc", "ip_addr": "unknown field"}
    _write_export(scratch_dir, "7", json.dumps([play, play | {TITLE: None}], indent=2))
    _write_export(scratch_dir, "listener_id=8", json.dumps([play | {"ts": "2023-05-01T10:00:00Z", "spotify_track_uri": None}]))
    rows = sorted(history_jobs.import_raw_exports(spark, scratch_dir).collect(), key=lambda r: r.listener_id)
    assert [(r.listener_id, r.ts.microsecond, r.track_uri, r.source_file) for r in rows] == [
        (7, 123456, "lib:track:abc", "history.json"), (8, 0, None, "history.json")]
    assert {(r[TITLE], r.master_metadata_album_artist_name) for r in rows} == {(play[TITLE], "")}


@pytest.mark.parametrize("broken", ['[{"ts": "2023-05-01T10:00:00Z", ', '[{"ts": "yesterday"}]', "not json"])
def test_broken_exports_fail(spark, scratch_dir, broken):
    # Deliberately corrupted made-up files.
    _write_export(scratch_dir, "7", broken)
    with pytest.raises(Exception, match="(?i)malformed|corrupt|parse|json"):
        history_jobs.import_raw_exports(spark, scratch_dir)
