"""Sessions and following tracks in small, hand-worked timelines."""

from __future__ import annotations

import datetime as dt

import pytest

from cadence.operators.sequences import listening_sessions, next_tracks
from cadence.schemas import PLAYS

TITLE, ARTIST = "master_metadata_track_name", "master_metadata_album_artist_name"


@pytest.fixture()
def timeline(spark):
    """Plays of made-up songs from (listener, time, title)."""
    def build(rows, **fields):
        blank = {f.name: None for f in PLAYS.fields} | {ARTIST: "b", "ms_played": 1_000} | fields
        rows = [blank | {"listener_id": u, "ts": at and dt.datetime.fromisoformat(at), TITLE: t} for u, at, t in rows]
        return spark.createDataFrame([tuple(r.values()) for r in rows], PLAYS)
    return build


def _sessions(df, **params):
    return sorted((r.listener_id, f"{r.first_ts:%d %H:%M}", f"{r.last_ts:%d %H:%M}", r.plays, r.ms_played)
                  for r in listening_sessions(df, **params).collect())


def test_a_session_ends_after_more_than_thirty_minutes(timeline):
    plays = timeline([(1, "2023-01-01 10:00", "x"), (1, "2023-01-01 10:30", "y"), (1, "2023-01-01 11:00:00.000001", "z"),
                      (2, "2023-01-01 10:40", "x"), (2, "2023-01-01 10:40", "y"), (2, None, "x"), (2, "2023-01-01 10:50", None)])
    expected = [(1, "01 10:00", "01 10:30", 2, 2_000), (1, "01 11:00", "01 11:00", 1, 1_000), (2, "01 10:40", "01 10:40", 2, 2_000)]
    assert _sessions(plays) == expected
    assert _sessions(plays.union(plays)) == expected


def test_sessions_run_on_across_midnights(timeline):
    every = lambda first, minutes, n: [(first + dt.timedelta(minutes=minutes * i)).isoformat() for i in range(n)]
    long = every(dt.datetime(2022, 12, 30, 13, 5), 25, 150)  # two days and a half without a pause
    plays = timeline([(1, at, "x") for at in [*long, "2023-01-03 23:45", "2023-01-04 00:15", "2023-01-04 09:00",
                                              "2023-01-04 23:50", "2023-01-05 00:21"]])
    assert _sessions(plays) == [
        (1, "03 23:45", "04 00:15", 2, 2_000), (1, "04 09:00", "04 09:00", 1, 1_000), (1, "04 23:50", "04 23:50", 1, 1_000),
        (1, "05 00:21", "05 00:21", 1, 1_000), (1, "30 13:05", "02 03:10", 150, 150_000)]


def test_following_tracks_are_counted_across_midnight_but_not_after_a_pause(timeline):
    plays = timeline([(1, "2023-01-01 23:50", "a"), (1, "2023-01-01 23:51", "a"), (1, "2023-01-02 00:21", "b"), (1, "2023-01-02 00:22", "a"),
                      (2, "2023-01-01 10:00", "a"), (2, "2023-01-01 10:01", "c"), (2, "2023-01-01 10:32", "a"), (2, "2023-01-01 10:33", "b")])
    got = sorted(map(tuple, next_tracks(plays.union(plays)).collect()))
    assert got == [("a - b", 1, "b - b", 2, pytest.approx(2 / 3)), ("a - b", 2, "c - b", 1, pytest.approx(1 / 3)), ("b - b", 1, "a - b", 1, 1.0)]
