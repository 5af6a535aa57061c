"""Hand-worked cases on small rows built by the tests (names and ids are made up)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions import array_mean, nested_array_mean, track_id, utc_year
from cadence.operators import catalog, charts, evaluation, history, lookups, popularity, split
from cadence.schemas import CATALOG_ITEMS, PLAYS, TRACK_ANALYSIS
from cadence.sources import read_csv_table, read_history_files, write_csv_table

UTC = dt.timezone.utc


def plays_df(spark, rows):
    """Plays with only the fields a case sets; the others are null."""
    full = []
    for r in rows:
        base = {f.name: None for f in PLAYS.fields}
        base.update({"listener_id": 1, "ms_played": 1000, "source_file": "a.json",
                     "logged_at": dt.datetime(2024, 1, 1, tzinfo=UTC)})
        base.update(r)
        full.append(tuple(base[f.name] for f in PLAYS.fields))
    return spark.createDataFrame(full, PLAYS)


def play(title, artist, uri="lib:track:x", ts=None, **extra):
    return {"master_metadata_track_name": title, "master_metadata_album_artist_name": artist,
            "track_uri": uri, "ts": ts, **extra}


def labels(df):
    return {r.track_artist: (r.track_listen_count, r.popularity) for r in df.collect()}


def counted(spark, spec):
    rows = []
    for name, n in spec.items():
        rows += [play(name, "x")] * n
    return plays_df(spark, rows)


def test_basic_labels(spark):
    plays = counted(spark, {"A": 5, "B": 3, "C": 2, "D": 1})
    assert labels(popularity.label_popularity(plays, topn=1)) == {"A - x": (5, 1), "D - x": (1, 0)}


def test_overlapping_sets_top_wins(spark):
    plays = counted(spark, {"A": 5, "B": 3, "C": 2, "D": 1})
    got = labels(popularity.label_popularity(plays, topn=3))
    assert got == {"A - x": (5, 1), "B - x": (3, 1), "C - x": (2, 1), "D - x": (1, 0)}


def test_all_tied_breaks_by_key(spark):
    plays = counted(spark, {"A": 1, "B": 1, "C": 1})
    # A is both the most and the least played once ties break by key: one row, label 1.
    assert labels(popularity.label_popularity(plays, topn=1)) == {"A - x": (1, 1)}


def test_few_keys_are_all_popular(spark):
    plays = counted(spark, {"A": 2, "B": 1})
    assert {v[1] for v in labels(popularity.label_popularity(plays, topn=5)).values()} == {1}


def test_null_name_dropped_and_null_artist_never_labelled(spark):
    plays = plays_df(spark, [play(None, "x"), play("A", None), play("A", None), play("B", "x")])
    assert history.clean_plays(plays).count() == 3
    assert labels(popularity.label_popularity(plays, topn=5)) == {"B - x": (1, 1)}


def test_key_collision_merges(spark):
    plays = plays_df(spark, [play("a - b", "c"), play("a", "b - c")])
    assert labels(popularity.label_popularity(plays, topn=1)) == {"a - b - c": (2, 1)}


def test_rerelease_keeps_earliest_uri(spark):
    plays = plays_df(spark, [
        play("A", "x", "lib:track:late", dt.datetime(2021, 1, 2, tzinfo=UTC)),
        play("A", "x", "lib:track:early", dt.datetime(2021, 1, 1, tzinfo=UTC)),
        play("A", "x", None, None)])
    row = popularity.label_popularity(plays, topn=1).first()
    assert (row.track_listen_count, row.track_uri) == (3, "lib:track:early")


def test_first_play_nulls_last(spark):
    plays = plays_df(spark, [play("A", "x", None, dt.datetime(2021, 1, 1, tzinfo=UTC)),
                             play("A", "x", "lib:track:b", dt.datetime(2021, 1, 1, tzinfo=UTC)),
                             play("A", "x", "lib:track:a", None)])
    assert popularity.first_play_per_track(plays).first().track_uri == "lib:track:b"


def test_year_boundary_and_files(spark):
    plays = plays_df(spark, [
        play("A", "x", ts=dt.datetime(2022, 12, 31, 23, 59, 59, tzinfo=UTC), source_file="f1"),
        play("A", "x", ts=dt.datetime(2023, 1, 1, 0, 0, 0, tzinfo=UTC), source_file="f1"),
        play("B", "x", ts=dt.datetime(2022, 6, 1, tzinfo=UTC), source_file="f2")])
    got = {r.year: r.plays for r in history.plays_per_year(plays).collect()}
    assert got == {2022: 2, 2023: 1}


def test_utc_year_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 0, 30, tzinfo=UTC),)], "ts timestamp")
        assert df.select(utc_year("ts")).first()[0] == 2023
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_uri_forms(spark):
    df = spark.createDataFrame([("a:b:c",), ("c",), (None,)], "u string")
    assert [r[0] for r in df.select(track_id("u")).collect()] == ["c", "c", None]


def test_first_genre_and_missing_hits(spark):
    hits = spark.createDataFrame([
        ("X", 1, [], dt.datetime(2024, 1, 1)), ("X", 2, ["rock"], dt.datetime(2024, 1, 1)),
        ("Y", 1, ["old"], dt.datetime(2023, 1, 1)), ("Y", 1, ["new"], dt.datetime(2024, 1, 1))],
        "query string, search_rank int, genres array<string>, fetched_at timestamp")
    got = {r.query: r.genre for r in lookups.artist_genre(hits).collect()}
    assert got == {"X": None, "Y": "new"}
    tracks = spark.createDataFrame([("t - X", "X"), ("u - Z", "Z")],
                                   "track_artist string, master_metadata_album_artist_name string")
    joined = {r.track_artist: r.genre for r in lookups.attach_genre(tracks, lookups.artist_genre(hits)).collect()}
    assert joined == {"t - X": None, "u - Z": None}


def test_nested_and_empty_means(spark):
    df = spark.createDataFrame([([[0.0, 1.0], [0.5, 0.5], [], None], [])],
                               "p array<array<double>>, b array<double>")
    segs = df.select(F.transform("p", lambda a: F.struct(a.alias("pitches"))).alias("segments"), "b")
    row = segs.select(nested_array_mean("segments", "pitches").alias("m"), array_mean("b").alias("e")).first()
    assert row.m == pytest.approx(0.5) and row.e is None


def test_analysis_means_and_missing_lookup(spark):
    analysis = spark.createDataFrame([
        Row(track_id="t1", duration=1.0, tempo=1.0,
            bars=[Row(start=0.0, duration=2.0, confidence=1.0), Row(start=2.0, duration=4.0, confidence=1.0)],
            tatums=[Row(start=0.0, duration=1.0, confidence=1.0)],
            segments=[Row(start=0.0, duration=1.0, confidence=1.0, loudness_start=0.0, loudness_max=-2.0,
                          loudness_max_time=0.0, pitches=[0.0, 1.0], timbre=[2.0])])], TRACK_ANALYSIS)
    means = lookups.analysis_means(analysis).first()
    assert (means.mean_bar_duration, means.mean_pitches, means.mean_max_loudness, means.mean_timbre,
            means.mean_tatums) == (3.0, 0.5, -2.0, 2.0, 1.0)
    feats = spark.createDataFrame([("t1", True), ("t2", False)], "track_id string, has_features boolean")
    tracks = spark.createDataFrame([("a", "lib:track:t1"), ("b", "lib:track:t2"), ("c", None)],
                                   "track_artist string, track_uri string")
    missing = {r.track_artist: (r.no_features, r.no_analysis)
               for r in lookups.missing_audio(tracks, feats, analysis).collect()}
    assert missing == {"b": (True, True), "c": (True, True)}


def test_minmax_and_constant_column(spark):
    df = spark.createDataFrame([(2.0, 4.0), (4.0, 4.0), (6.0, 4.0)], "a double, b double")
    got = charts.minmax_normalize(df, ["a", "b"]).collect()
    assert [r.a for r in got] == [0.0, 0.5, 1.0] and all(r.b is None for r in got)


def test_spread_needs_two_values(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, None), (3.0, None)], "a double, b double")
    got = {r.feature: (r.mean, r.std) for r in charts.feature_stats(df, ["a", "b"]).collect()}
    assert got == {"a": (2.0, 1.0), "b": (7.0, None)}


def test_shared_title_bar(spark):
    chart = spark.createDataFrame([("Intro", 10), ("Intro", 4)],
                                  "master_metadata_track_name string, track_listen_count long")
    assert charts.title_bars(chart).first().mean_listen_count == 7.0


def test_split_size(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("k"))
    assert split.with_split(df, "k").where("is_train").count() == 410


def test_zscore_with_training_statistics(spark):
    df = spark.createDataFrame([(1.0, 5.0, True), (3.0, 5.0, True), (5.0, 9.0, False)],
                               "x double, c double, is_train boolean")
    stats = split.training_statistics(df, ["x", "c"])
    got = split.standardize(df, stats).collect()
    assert [r.x for r in got] == [-1.0, 1.0, 3.0] and [r.c for r in got] == [0.0, 0.0, 4.0]


def test_vote_tie_goes_low(spark):
    df = spark.createDataFrame([(0.75, 0.25)], "a double, b double")
    row = evaluation.soft_vote(df, ["a", "b"]).first()
    assert (row.probability, row.prediction) == (0.5, 0)


def test_report_and_matrix(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (0, 1), (0, 1)], "label int, prediction int")
    report = {r.label: r for r in evaluation.classification_report(df, include_accuracy=True).collect()}
    assert (report["0"].precision, report["0"].recall, report["0"].f1) == (0.0, 0.0, 0.0)
    assert (report["1"].precision, report["1"].recall) == (0.5, 1.0)
    assert report["1"].f1 == pytest.approx(2 / 3) and report["accuracy"].f1 == 0.5
    matrix = {(r.actual, r.predicted): r["count"] for r in evaluation.confusion_matrix(df).collect()}
    assert matrix == {(0, 0): 0, (0, 1): 2, (1, 0): 0, (1, 1): 2}


def test_offset_guard(spark):
    with pytest.raises(ValueError):
        catalog.random_draws(spark, 5, offset_max=1001)


def test_wildcards_on_edges(spark):
    items = spark.createDataFrame([("u1", "track", "Ab "), ("u2", "track", "éa"), ("u3", "track", "XyZ")],
                                  "uri string, item_type string, name string")
    got = {(r.pattern, r.uri) for r in catalog.matched_patterns(items).collect()}
    assert ("a%", "u1") in got and ("%b", "u1") not in got and ("%b%", "u1") in got
    assert ("e%", "u2") not in got and ("%a", "u2") in got
    assert {("x%", "u3"), ("%z", "u3"), ("%y%", "u3")} <= got


def test_filter_catalog_rules(spark):
    items = spark.createDataFrame([
        ("lib:track:1", "track", "One", [("Band", "a")], "LP", 2020, "Synthwave", None, None, True,
         False, ["US"], 1, 1),
        ("lib:track:2", "track", "Two", [], None, None, "synthwave", None, None, None, None, None, 1, 1)],
        CATALOG_ITEMS)
    ids = lambda **kw: {r.uri for r in catalog.filter_catalog(items, **kw).collect()}
    assert ids(genre="SYNTHWAVE") == {"lib:track:1", "lib:track:2"}
    assert ids(artist="band") == {"lib:track:1"}
    assert ids(market="US", tag_hipster=True, tag_new=False, year=2020) == {"lib:track:1"}
    assert ids(tag_hipster=False) == set()


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up names that stress the delimited-text format.
    names = ["a,b", 'say "hi"', "two\nlines", " edge ", "NA", "null", "Ünïcødé", ""]
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("x", T.DoubleType()), T.StructField("ts", T.TimestampType())])
    when = dt.datetime(2024, 5, 6, 7, 8, 9, 123456, tzinfo=UTC)
    df = spark.createDataFrame([(i, n, 0.1 + i / 3, when) for i, n in enumerate(names)] + [(99, None, None, None)],
                               schema)
    path = write_csv_table(df.repartition(3), f"{scratch_dir}/csv")
    back = {r.i: r for r in read_csv_table(spark, path, schema).collect()}
    for i, n in enumerate(names):
        assert back[i].name == n or (n == "" and back[i].name is None)
        assert back[i].x == 0.1 + i / 3
        assert back[i].ts == when.replace(tzinfo=None)
    assert back[99].name is None and back[99].x is None


def test_json_history_reads_and_rejects_malformed(spark, scratch_dir):
    # A made-up export file: a pretty-printed JSON array of two plays.
    good = [{"ts": "2022-12-31T23:59:59Z", "master_metadata_track_name": "A",
             "master_metadata_album_artist_name": "x", "track_uri": "lib:track:1", "listener_id": 1},
            {"ts": "2023-01-01T00:00:00Z", "master_metadata_track_name": None, "listener_id": 1}]
    os.makedirs(f"{scratch_dir}/good")
    with open(f"{scratch_dir}/good/h.json", "w", encoding="utf-8") as f:
        json.dump(good, f, indent=2)
    plays = read_history_files(spark, f"{scratch_dir}/good/*.json")
    assert plays.count() == 2 and history.clean_plays(plays).count() == 1
    assert {r[0] for r in plays.select(utc_year("ts")).collect()} == {2022, 2023}
    os.makedirs(f"{scratch_dir}/bad")
    with open(f"{scratch_dir}/bad/h.json", "w", encoding="utf-8") as f:
        f.write('[{"ts": "2022-01-01T00:00:00Z", "listener_id": "not a number"')
    with pytest.raises(Exception):
        read_history_files(spark, f"{scratch_dir}/bad/*.json").collect()


def test_load_history_by_year_across_files(spark, scratch_dir):
    # Two made-up export files that share the year 2022.
    os.makedirs(f"{scratch_dir}/exports")
    files = {"a.json": [{"ts": "2022-03-01T10:00:00Z", "master_metadata_track_name": "A",
                         "master_metadata_album_artist_name": "x", "listener_id": 1,
                         "source_file": "a.json"}],
             "b.json": [{"ts": "2022-11-01T10:00:00Z", "master_metadata_track_name": "B",
                         "master_metadata_album_artist_name": "x", "listener_id": 1,
                         "source_file": "b.json"},
                        {"ts": None, "master_metadata_track_name": "C", "listener_id": 1,
                         "source_file": "b.json"}]}
    for name, rows in files.items():
        with open(f"{scratch_dir}/exports/{name}", "w", encoding="utf-8") as f:
            json.dump(rows, f, indent=2)
    by_year = history.load_history(spark, f"{scratch_dir}/exports/*.json", by_year=True)
    assert [(r.year, r.n) for r in by_year.groupBy("year").agg(F.count("*").alias("n")).collect()] == [(2022, 2)]
    assert history.load_history(spark, f"{scratch_dir}/exports/*.json").count() == 3


def test_listen_count_per_play_with_hot_key(spark):
    plays = counted(spark, {"hot": 30, "cold": 1})
    plays = plays.union(plays_df(spark, [play("orphan", None)]))
    got = {(r.track_artist, r.track_listen_count) for r in popularity.with_listen_count(plays).collect()}
    assert got == {("hot - x", 30), ("cold - x", 1), (None, None)}


def _first_play_brute_force(rows):
    """Earliest play per key: ts (missing last), then URI (missing last), then title."""
    best = {}
    for r in rows:
        key = f"{r['master_metadata_track_name']} - {r['master_metadata_album_artist_name']}"
        ts, uri = r["ts"], r["track_uri"]
        order = (ts is None, ts or dt.datetime.min.replace(tzinfo=UTC), uri is None, uri or "",
                 r["master_metadata_track_name"], r["master_metadata_album_artist_name"])
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    return {k: (v[1]["track_uri"], v[1]["ts"]) for k, v in best.items()}


@pytest.mark.parametrize("topn", [1, 2, 5])
def test_overall_labels_take_the_first_play_of_each_selected_key(spark, topn):
    early, late = dt.datetime(2022, 1, 1, tzinfo=UTC), dt.datetime(2023, 6, 1, tzinfo=UTC)
    rows = [
        # Several plays share the earliest time; the smallest URI wins, a missing URI loses.
        play("A", "x", "lib:track:b", early), play("A", "x", "lib:track:a", early),
        play("A", "x", None, early), play("A", "x", "lib:track:0", late),
        play("A", "x", "lib:track:0", None),
        # Every time missing: the first play is the smallest URI among them.
        play("B", "x", "lib:track:q", None), play("B", "x", "lib:track:p", None),
        # Repeated identical rows.
        play("C", "x", "lib:track:c", late), play("C", "x", "lib:track:c", late),
        play("C", "x", None, early),
        play("D", "x", "lib:track:d", late),
    ]
    got = {r.track_artist: (r.track_uri, r.track_listen_count, r.popularity)
           for r in popularity.label_popularity(plays_df(spark, rows), topn=topn).collect()}
    grouped = {r.track_artist: (r.track_uri, r.track_listen_count, r.popularity)
               for r in popularity.label_popularity(plays_df(spark, rows).withColumn("g", F.lit(1)),
                                                    topn=topn, by=["g"]).collect()}
    first = _first_play_brute_force(rows)
    assert got == grouped
    for key, (uri, _, _) in got.items():
        assert uri == first[key][0]
    assert first["A - x"][0] == "lib:track:a" and first["B - x"][0] == "lib:track:p"
    assert first["C - x"][0] is None
