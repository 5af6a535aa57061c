"""Properties of the trained ensemble, the scoring jobs and the per-listener playlists."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.operators import catalog, listener_models, model, network
from cadence.operators.evaluation import vote_classes
from cadence.plans import catalog_jobs, listener_playlist_jobs, lookup_jobs, model_jobs
from cadence.schemas import MODEL_FEATURES


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


def test_ensemble_probabilities_and_votes(spark, tables_dir):
    rows = model_jobs.train_ensemble(spark, tables_dir).collect()
    assert rows
    for r in rows:
        for p in (r.forest_probability, r.network_probability, r.probability):
            assert 0.0 <= p <= 1.0
        assert r.probability == pytest.approx((r.forest_probability + r.network_probability) / 2)
        assert r.prediction == (1 if r.probability > 0.5 else 0)


def test_held_out_accuracy_beats_chance(spark, tables_dir):
    report = {r.label: r for r in model_jobs.evaluate_ensemble(spark, tables_dir).collect()}
    assert set(report) == {"0", "1", "macro avg", "weighted avg", "accuracy"}
    assert report["accuracy"].precision >= 0.7
    scored = model_jobs.held_out_scores(spark, tables_dir)
    assert report["accuracy"].support == scored.count()


def test_reloaded_model_predicts_the_same(spark, tables_dir):
    rows = model_jobs.model_round_trip(spark, tables_dir).collect()
    assert rows
    assert all(r.probability == r.loaded_probability and r.prediction == r.loaded_prediction for r in rows)


def test_row_scores_the_same_alone_and_in_a_batch(spark, tables_dir):
    fitted, _ = model_jobs.fitted(spark, tables_dir)
    pool = catalog_jobs.candidates(spark, tables_dir)
    batch = {r.uri: r.probability for r in model.score(fitted, pool, keep=["uri"]).collect()}
    one = pool.orderBy("uri").limit(1)
    alone = model.score(fitted, one, keep=["uri"]).first()
    assert batch[alone.uri] == pytest.approx(alone.probability, abs=1e-12)
    assert len({round(p, 6) for p in batch.values()}) > 1


def test_candidate_equal_to_training_row_gets_its_probability(spark, tables_dir):
    fitted, rows = model_jobs.fitted(spark, tables_dir)
    one = rows.where(~F.col("is_train")).orderBy("track_artist").limit(1)
    as_training = model.score(fitted, one, keep=["track_artist"]).first()
    as_candidate = model.score(fitted, one.select(*MODEL_FEATURES), keep=[]).first()
    assert as_training.probability == pytest.approx(as_candidate.probability, abs=1e-12)


def test_single_class_training_fails(spark, tables_dir):
    training = lookup_jobs.written_training_table(spark, tables_dir).where(F.col("popularity") == 1)
    with pytest.raises(ValueError):
        model.fit_ensemble(training, flag="absent")


def test_split_sizes_and_layout_independence(spark, tables_dir):
    training = lookup_jobs.written_training_table(spark, tables_dir)
    n = training.count()
    from cadence.operators import split
    one = {r.track_artist: r.is_train for r in split.with_split(training, "track_artist").collect()}
    many = {r.track_artist: r.is_train
            for r in split.with_split(training.repartition(7), "track_artist", prefix=1).collect()}
    assert sum(one.values()) == int(0.82 * n)
    assert one == many


def test_build_playlist_laws(spark, tables_dir):
    rows = model_jobs.build_playlist(spark, tables_dir).collect()
    assert len(rows) <= 10
    assert len({(r.track, r.artist, r.uri) for r in rows}) == len(rows)
    scored = {r.uri: r.prediction for r in model_jobs.score_catalog(spark, tables_dir).collect()}
    genre = {r.uri.split(":")[-1] for r in catalog_jobs.filter_catalog(spark, tables_dir).collect()}
    for r in rows:
        assert scored[r.uri] == 1 and r.uri in genre


def test_listener_models_separate_planted_classes(spark):
    # Two listeners with a clean planted signal: popular tracks have high energy.
    rows = []
    for listener in (1, 2):
        for i in range(10):
            for label in (0, 1):
                base = 0.8 if label else 0.2
                rows.append((listener, f"t{listener}-{label}-{i}", label,
                             *[base + 0.01 * ((i * (j + 3)) % 7) for j in range(len(MODEL_FEATURES))]))
    columns = ["listener_id", "track_artist", "popularity", *MODEL_FEATURES]
    training = spark.createDataFrame(rows, columns)
    params = listener_models.fit(training, "listener_id")
    assert params.count() == 2
    probes = spark.createDataFrame(
        [(1, "hi", *[0.85] * len(MODEL_FEATURES)), (2, "lo", *[0.15] * len(MODEL_FEATURES)),
         (3, "none", *[0.5] * len(MODEL_FEATURES))], ["listener_id", "uri", *MODEL_FEATURES])
    scored = {r.uri: r for r in listener_models.score(params, probes, "listener_id").collect()}
    assert set(scored) == {"hi", "lo"}
    assert scored["hi"].prediction == 1 and scored["lo"].prediction == 0


def test_playlists_per_listener_laws(spark, tables_dir):
    rows = listener_playlist_jobs.playlists_per_listener(spark, tables_dir).collect()
    assert rows
    by_listener = {}
    for r in rows:
        by_listener.setdefault(r.listener_id, []).append(r)
        assert r.probability > 0.5
    for listener, picks in by_listener.items():
        assert len(picks) <= 10
        assert len({p.uri for p in picks}) == len(picks)
        assert sorted(p.rank for p in picks) == list(range(1, len(picks) + 1))
        assert len({p.genre for p in picks}) == 1


def test_build_playlist_from_sampled_candidates(spark, tables_dir):
    rows = model_jobs.build_playlist(spark, tables_dir, n_draws=200).collect()
    sampled = {r.uri.split(":")[-1] for r in catalog_jobs.sample_catalog(spark, tables_dir).collect()}
    assert len(rows) <= 10
    assert all(r.uri in sampled for r in rows)


def test_listener_model_parameters_match_brute_force(spark):
    # Built rows: five listeners with both classes, one with a single class
    # (no model), and one feature that is constant everywhere.
    rng = random.Random(3)
    rows = []
    for listener in range(6):
        for i in range(15):
            cls = 1 if (i % 3 or listener == 5) else 0
            x = [rng.gauss(listener, 1 + j) for j in range(len(MODEL_FEATURES))]
            x[2] = 7.0
            rows.append((listener, cls, *x))
    training = spark.createDataFrame(rows, ["listener_id", "popularity", *MODEL_FEATURES])
    params = {r.listener_id: r for r in listener_models.fit(training, "listener_id").collect()}
    assert set(params) == {0, 1, 2, 3, 4}
    for listener, p in params.items():
        x = np.array([r[2:] for r in rows if r[0] == listener])
        y = np.array([r[1] for r in rows if r[0] == listener])
        mean, std = x.mean(axis=0), x.std(axis=0)
        std[std == 0] = 1.0
        z = (x - mean) / std
        assert np.allclose(p["mean"], mean, atol=1e-9) and np.allclose(p["std"], std, atol=1e-9)
        for c in (0, 1):
            assert abs(p[f"prior_{c}"] - (y == c).mean()) < 1e-12
            assert np.allclose(p[f"mu_{c}"], z[y == c].mean(axis=0), atol=1e-9)
            assert np.allclose(p[f"var_{c}"], np.maximum(z[y == c].var(axis=0), listener_models.VARIANCE_FLOOR),
                               atol=1e-9)


def test_a_class_is_voted_for_by_the_members_mean(spark):
    rows = spark.createDataFrame([(1, [0.2, 0.5, 0.3], [0.2, 0.1, 0.7]), (2, [0.4, 0.4, 0.2], [0.4, 0.4, 0.2])],
                                 "id int, a array<double>, b array<double>")
    got = {r.id: (r.prediction, r.probability) for r in vote_classes(rows, ["a", "b"], ["x", "y", "z"]).collect()}
    assert got == {1: ("z", pytest.approx(0.5)), 2: ("x", pytest.approx(0.4))}


def _tracks(spark, n, genre_of, danceability_of):
    """Made-up candidates whose other features are noise."""
    draw = random.Random(3)
    rows = [(f"t{i:04}", genre_of(i), danceability_of(i), *[draw.random() for _ in MODEL_FEATURES[1:]]) for i in range(n)]
    return spark.createDataFrame(rows, ["uri", "genre", *MODEL_FEATURES])


def test_text_targets_with_several_classes_are_learned_and_saved(spark, scratch_dir):
    names = ["ambient", "funk", "\u00e9lectro"]
    tracks = _tracks(spark, 360, lambda i: names[i % 3], lambda i: i % 3 + random.Random(i).random() / 3)
    train, rest = tracks.where("uri < 't0240'"), tracks.where("uri >= 't0240'")
    fitted = model.fit_ensemble(train, target="genre", order_by="uri", layout_partitions=2, trees=20, max_iter=100)
    got = model.predict_class(model.load_model(model.save_model(fitted, scratch_dir)), rest, keep=["uri", "genre"]).collect()
    assert len(got) == 120 and sum(r.genre == r.prediction for r in got) >= 108
    assert all(1 / 3 <= r.probability <= 1 for r in got)
    with pytest.raises(ValueError, match="single"):
        model.fit_ensemble(tracks.where("genre = 'funk'"), target="genre")


def test_large_tables_train_the_same_network_from_blocks(spark):
    tracks = _tracks(spark, 640, lambda i: "abc"[i % 3], lambda i: i % 3 + random.Random(i).random() / 3)

    def weights(large, max_iter, partitions=1):
        return model.fit_ensemble(tracks, target="genre", order_by="uri", layout_partitions=partitions, trees=1, max_depth=1,
                                  max_iter=max_iter, large=large).stages[3].weights.toArray()

    start, one, blocks = weights(False, 0), weights(False, 1), weights(True, 1)
    assert np.array_equal(start, weights(True, 0))
    cosine = (one - start) @ (blocks - start) / np.linalg.norm(one - start) / np.linalg.norm(blocks - start)
    assert cosine > 0.99999  # the first step follows the slope of the same loss
    assert np.array_equal(weights(True, 4, partitions=3), weights(True, 4, partitions=3))


def test_the_slope_is_that_of_the_loss():
    draw, layers = np.random.default_rng(1), [3, 4, 2]
    rows, labels, weights = draw.normal(size=(50, 3)).astype(np.float32), draw.integers(0, 2, 50), draw.normal(size=26)
    slope = network.loss_and_slope(weights, rows, labels, layers)[1]
    for i, move in enumerate(np.eye(26) * 0.01):
        ahead, behind = (network.loss_and_slope(weights + m, rows, labels, layers)[0] for m in (move, -move))
        assert slope[i] == pytest.approx((ahead - behind) / 0.02, abs=0.01)


def test_unknown_and_held_out_genres_are_predicted(spark, tables_dir):
    pool = {r.uri: r.genre for r in catalog_jobs.candidates(spark, tables_dir).collect()}
    rows = model_jobs.predict_genres(spark, tables_dir, trees=5, max_iter=20).collect()
    known = [u for u, g in pool.items() if g is not None]
    by_digest = sorted(known, key=lambda u: hashlib.md5(f"42:{u}".encode()).hexdigest())
    trained = set(by_digest[:82 * len(known) // 100])
    assert {r.uri: r.genre for r in rows} == {u: g for u, g in pool.items() if u not in trained}
    assert {r.predicted_genre for r in rows} <= {pool[u] for u in trained}


def test_similar_tracks_equal_measuring_every_pair(spark, tables_dir):
    pool = catalog_jobs.candidates(spark, tables_dir)
    twins = pool.limit(30).withColumn("uri", F.concat(F.lit("twin "), "uri"))  # ties in distance
    pool = pool.unionByName(twins)
    wanted = lookup_jobs.written_training_table(spark, tables_dir).where("popularity = 1").limit(40)
    got = sorted(map(tuple, catalog.similar_tracks(wanted, pool, MODEL_FEATURES, 10).select("track_artist", "rank", "uri", "distance").collect()))
    rows = pool.collect()
    features = np.array([[r[f] for f in MODEL_FEATURES] for r in rows], dtype=float)
    mean, spread = features.mean(axis=0), features.std(axis=0)
    expected = []
    for w in wanted.collect():
        apart = (((features - [w[f] for f in MODEL_FEATURES]) / spread) ** 2).sum(axis=1) ** 0.5
        near = sorted((round(d, 9), r.uri) for d, r in zip(apart, rows) if r.uri != w.track_id)[:10]
        expected += [(w.track_artist, i, uri, pytest.approx(d, abs=1e-6)) for i, (d, uri) in enumerate(near, 1)]
    assert got == sorted(expected, key=lambda r: r[:2])


def test_similar_tracks_do_not_put_all_pairs_in_order(spark, tables_dir, capsys):
    model_jobs.similar_tracks(spark, tables_dir).explain()
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan and "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_market_playlists_hold_the_liked_tracks_of_each_market(spark, tables_dir):
    got = model_jobs.market_playlists(spark, tables_dir).collect()
    scores = {r.uri for r in model_jobs.score_catalog(spark, tables_dir).where("prediction = 1").collect()}
    offers = {}
    for item in spark.read.parquet(f"{tables_dir}/catalog_items.parquet").where("item_type = 'track'").collect():
        uri = item.uri.split(":")[-1]
        for market in item.markets or [] if uri in scores else []:
            for tag, on in (("new", item.is_new), ("hipster", item.is_hipster)):
                if on:
                    offers.setdefault((market, tag), set()).add(uri)
    digest = lambda uri: hashlib.md5(f"42:{uri}".encode()).hexdigest()
    assert {(r.market, r.tag, r.uri) for r in got} == {
        (*key, uri) for key, uris in offers.items() for uri in sorted(uris, key=digest)[:10]}
    assert len(got) == len({(r.market, r.tag, r.uri) for r in got}) > 0
