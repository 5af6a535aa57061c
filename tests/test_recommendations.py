"""Recommendations for every listener: who gets what, how many, and the same on every run."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from cadence.operators import recommend
from cadence.operators.popularity import play_counts
from cadence.operators.recommend import numbered, rate_plays, recommend_unplayed
from cadence.plans import listener_jobs
from cadence.schemas import PLAYS

TITLE, ARTIST = "master_metadata_track_name", "master_metadata_album_artist_name"


def _plays(spark, rows):
    blank = {f.name: None for f in PLAYS.fields}
    return spark.createDataFrame([tuple((blank | {"listener_id": u, TITLE: t, ARTIST: a}).values()) for u, t, a in rows], PLAYS)


def _recommend(spark, scratch_dir, rows, **params):
    rate_plays(play_counts(_plays(spark, rows), by=["listener_id"])).write.parquet(f"{scratch_dir}/rated")
    return recommend_unplayed(spark.read.parquet(f"{scratch_dir}/rated"), **params).collect()


@pytest.mark.parametrize("listeners, tracks", [(6, 40), (30, 60), (80, 300)])
def test_recommendations_stay_within_a_group_of_like_taste(spark, scratch_dir, listeners, tracks):
    # Made-up plays: two groups of listeners with no track in common, each playing half of theirs.
    draw, rows, own = random.Random(listeners), [], {}
    for user in range(2 * listeners):
        group = user % 2
        own[user] = {f"song {t} - band {group}" for t in draw.sample(range(tracks), tracks // 2)}
        rows += [(user, *key.split(" - ")) for key in own[user] for _ in range(draw.randint(1, 9))]
    got = _recommend(spark, scratch_dir, rows)
    assert len(got) == 20 * listeners
    assert not [r for r in got if r.track_artist in own[r.listener_id]]
    assert sum(r.track_artist.endswith(f"band {r.listener_id % 2}") for r in got) >= 0.9 * len(got)


def test_listeners_short_of_unplayed_tracks_get_all_of_them(spark, scratch_dir):
    # Made-up plays; listener 1 has played everything, listener 2 all but three tracks, two plays lack an artist or a title.
    rows = [(1, f"song {i}", "band") for i in range(70)] + [(2, f"song {i}", "band") for i in range(67)]
    rows += [(3, "song 1", "band")] * 5 + [(4, "song 5", None), (5, None, "band")]
    got = {}
    for r in sorted(_recommend(spark, scratch_dir, rows), key=lambda r: r.rank):
        got.setdefault(r.listener_id, []).append(r)
    assert {u: [r.rank for r in rs] for u, rs in got.items()} == {2: [1, 2, 3], 3: list(range(1, 11))}
    assert {r.track_artist for r in got[2]} == {f"song {i} - band" for i in (67, 68, 69)}
    assert all(a.score >= b.score for rs in got.values() for a, b in zip(rs, rs[1:]))


def test_best_unplayed_tracks_equal_scoring_every_pair(monkeypatch):
    monkeypatch.setattr(recommend, "SCORES_AT_ONCE", 200)  # several steps per batch
    draw = np.random.default_rng(3)
    tastes, tracks = draw.normal(size=(9, 4)).astype("float32"), draw.normal(size=(150, 4)).astype("float32")
    tracks[100:] = tracks[:50]  # equal scores
    played = [draw.choice(150, size, replace=False) for size in (1, 5, 20, 60, 100, 145, 148, 149, 150)]
    users = pd.DataFrame({"length": np.inf, "id": range(9), "factors": list(tastes), "played": played})
    items = pd.DataFrame({"length": np.linalg.norm(tracks.astype(float), axis=1), "id": range(150), "factors": list(tracks),
                          "played": None}).sort_values(["length", "id"], ascending=[False, True])
    rows = pd.concat([users, items], ignore_index=True)
    got = pd.concat(recommend._best_unplayed(iter([rows[:4], rows[4:40], rows[40:]]), 10))
    scores = (tastes.astype(float) @ tracks.astype(float).T).astype("float32")
    expected = [(u, i) for u in range(9) for i in sorted(set(range(150)) - set(played[u]), key=lambda i: (-scores[u, i], i))[:10]]
    assert list(zip(got["user"], got["item"])) == expected


def test_listeners_and_tracks_are_not_paired_up_in_rows(spark, scratch_dir, capsys):
    rows = [(u, f"song {t}", "band") for u in range(5) for t in range(u, 30)]  # made-up plays
    rate_plays(play_counts(_plays(spark, rows), by=["listener_id"])).write.parquet(f"{scratch_dir}/rated")
    recommend_unplayed(spark.read.parquet(f"{scratch_dir}/rated"), max_iter=1).explain()
    plan = capsys.readouterr().out
    assert "MapInPandas" in plan and "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_no_plays_give_no_recommendations(spark, scratch_dir):
    assert _recommend(spark, scratch_dir, []) == []


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_two_runs_recommend_the_same(spark, data_root, folder):
    first, second = (sorted(map(tuple, listener_jobs.recommend_from_listeners(spark, f"{data_root}/{folder}").collect()))
                     for _ in range(2))
    assert first == second and len(first) == 10 * len({r[0] for r in first})


def test_numbers_are_dense_and_do_not_depend_on_the_layout(spark):
    names = spark.range(1_000).selectExpr("concat('n', id % 700) AS name")
    got = {r.name: r.number for r in numbered(names.repartition(7), "name", "number", buckets=16).collect()}
    assert sorted(got.values()) == list(range(700))
    assert got == {r.name: r.number for r in numbered(names.coalesce(1), "name", "number", buckets=16).collect()}
