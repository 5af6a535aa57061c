"""Jobs that split the training table, fit and evaluate the ensemble, and score the catalogue.

The training table is written once (a lineage cut before the iterative fit)
and the fitted model is kept for the life of the session, keyed by the table
folder, so the evaluation, round-trip, scoring and playlist jobs share one fit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import track_id, utc_year
from cadence.operators import backtest, catalog, evaluation, lookups, model, split
from cadence.plans import catalog_jobs, label_jobs, lookup_jobs, tables, written
from cadence.schemas import MODEL_FEATURES
from cadence.session import run_dir
from cadence.sources import write_parquet_table

KEY = "track_artist"
TRAIN_SIZE = 0.82
SEED = 42

_FITTED: dict[tuple[str, str], tuple[tuple, PipelineModel, DataFrame]] = {}


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written training table with its ``is_train`` flag."""
    training = lookup_jobs.written_training_table(spark, tables_dir)
    return split.with_split(training, KEY, TRAIN_SIZE, SEED)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or held-out, per training-table row: exactly floor(0.82 n) training rows."""
    return split_rows(spark, tables_dir).select(KEY, "is_train")


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve model features z-scored with training-row statistics, for every row."""
    rows = split_rows(spark, tables_dir)
    stats = split.training_statistics(rows, MODEL_FEATURES)
    return split.standardize(rows, stats, keep=[KEY, "is_train"])


def fitted(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The fitted ensemble and the split training table, fit once per session and input state."""
    key, state = (spark.sparkContext.applicationId, tables_dir), written.input_state(spark, tables_dir)
    if key not in _FITTED or _FITTED[key][0] != state:
        if key in _FITTED:
            _FITTED[key][2].unpersist()
        rows = split_rows(spark, tables_dir).cache()
        fitted_model = model.fit_ensemble(rows, MODEL_FEATURES, "popularity", "is_train", order_by=KEY)
        _FITTED[key] = state, fitted_model, rows
    return _FITTED[key][1:]


def held_out_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows scored by both members and the vote."""
    fitted_model, rows = fitted(spark, tables_dir)
    return model.score(fitted_model, rows.where(~F.col("is_train")), keep=[KEY, "popularity"])


def _member(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    scored = held_out_scores(spark, tables_dir)
    return scored.select(KEY, "popularity", F.col(column).alias("probability"),
                         (F.col(column) > F.lit(0.5)).cast("int").alias("prediction"))


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows scored by the 200-tree random forest."""
    return _member(spark, tables_dir, model.FOREST_PROBABILITY)


def train_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows scored by the (100, 50) neural network."""
    return _member(spark, tables_dir, model.NETWORK_PROBABILITY)


def train_ensemble(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Fit the soft-voting ensemble, save it, and score the held-out rows."""
    fitted_model, _ = fitted(spark, tables_dir)
    model.save_model(fitted_model, run_dir(spark, "models"), name)
    return held_out_scores(spark, tables_dir).select(
        KEY, "popularity", model.FOREST_PROBABILITY, model.NETWORK_PROBABILITY, "probability",
        "prediction")


def evaluate_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and per-class precision, recall, F1 and support on held-out rows."""
    scored = held_out_scores(spark, tables_dir)
    return evaluation.classification_report(scored, "popularity", "prediction", include_accuracy=True)


def backtest_rows(spark: SparkSession, tables_dir: str, topn: int = label_jobs.TRAINING_TOPN) -> DataFrame:
    """For each year, the training table of all earlier plays and that of the year's own plays; written.

    It holds at most ``4 * topn`` rows for each calendar year, however long the history is.
    """
    plays = tables.plays(spark, tables_dir)
    years = [r[0] for r in plays.where("ts is not null").select(utc_year("ts")).distinct().collect()]
    path = write_parquet_table(backtest.labelled_by_fold(plays, sorted(years), topn), run_dir(spark, "backtest_labels"))
    rows = lookups.training_table(
        spark.read.parquet(path), tables.artist_hits(spark, tables_dir), tables.track_features(spark, tables_dir),
        tables.track_analysis(spark, tables_dir), bounded=True, keep=backtest.FOLD)
    return spark.read.parquet(write_parquet_table(rows, run_dir(spark, "backtest_rows")))


def backtest_by_year(spark: SparkSession, tables_dir: str, fits_at_once: int = 4, **params) -> DataFrame:
    """How well the ensemble, trained on all earlier listening, foresees what is liked in each year.

    A year is left out when none of its tracks is new to the model or when all earlier tracks have one
    label.  ``params`` go to the ensemble (``trees``, ``max_iter``, ...).
    """
    rows = backtest.unseen_tests(backtest_rows(spark, tables_dir)).cache()
    sizes = rows.groupBy("year").agg(
        F.count_if("is_train").alias("train_rows"), F.count_if(~F.col("is_train")).alias("test_rows"),
        F.count_distinct(F.when(F.col("is_train"), F.col("popularity"))).alias("labels"))
    usable = sizes.where("test_rows > 0 and labels = 2").orderBy("year").collect()

    def tested(size) -> DataFrame:
        fold = rows.where(F.col("year") == size.year)
        fitted_model = model.fit_ensemble(fold, MODEL_FEATURES, "popularity", "is_train", order_by=KEY, **params)
        scored = model.score(fitted_model, fold.where("not is_train"), keep=["year", "popularity"])
        return scored.select("year", F.lit(size.train_rows).cast("long").alias("train_rows"),
                             (F.col("prediction") == F.col("popularity")).alias("right"))

    if not usable:
        return spark.createDataFrame([], "year int, train_rows long, test_rows long, correct long, accuracy double")
    with ThreadPoolExecutor(fits_at_once) as pool:
        parts = list(pool.map(inheritable_thread_target(spark)(tested), usable))
    return (reduce(DataFrame.unionByName, parts).groupBy("year", "train_rows")
            .agg(F.count(F.lit(1)).alias("test_rows"), F.count_if("right").alias("correct"))
            .select("year", "train_rows", "test_rows", "correct", (F.col("correct") / F.col("test_rows")).alias("accuracy")))


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the ensemble to a fresh location, load it back and score with both."""
    fitted_model, rows = fitted(spark, tables_dir)
    path = model.save_model(fitted_model, run_dir(spark, "model_round_trip"))
    loaded = model.load_model(path)
    held_out = rows.where(~F.col("is_train"))
    original = model.score(fitted_model, held_out, keep=[KEY]).select(KEY, "probability", "prediction")
    again = model.score(loaded, held_out, keep=[KEY]).select(
        KEY, F.col("probability").alias("loaded_probability"),
        F.col("prediction").alias("loaded_prediction"))
    return original.join(again, KEY, "inner")


def score_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue candidate scored by the trained ensemble."""
    fitted_model, _ = fitted(spark, tables_dir)
    pool = catalog_jobs.candidates(spark, tables_dir)
    return model.score(fitted_model, pool, keep=["uri"]).select("uri", "probability", "prediction")


def build_playlist(spark: SparkSession, tables_dir: str, num_songs: int = 10,
                   genre: str = catalog_jobs.PLAYLIST_GENRE, seed: int = SEED,
                   n_draws: int | None = None, **filters) -> DataFrame:
    """Up to ``num_songs`` distinct tracks of a genre that the ensemble predicts are liked.

    ``n_draws=None`` scores the whole genre-filtered catalogue; a number scores
    only the tracks found by that many seeded wildcard draws (``sample_catalog``).
    ``filters`` narrow the catalogue further (``tag_hipster``, ``tag_new``, ``market``, ...).
    """
    fitted_model, _ = fitted(spark, tables_dir)
    pool = catalog_jobs.genre_candidates(spark, tables_dir, genre, **filters)
    if n_draws is not None:
        sampled = catalog_jobs.sample_catalog(spark, tables_dir, n_draws, seed, genre, **filters)
        pool = pool.join(sampled.select(track_id("uri").alias("uri")).distinct(), "uri", "left_semi")
    scored = model.score(fitted_model, pool, keep=["track", "artist", "uri"])
    return catalog.pick_playlist(evaluation.keep_liked(scored), num_songs, seed)


def market_playlists(spark: SparkSession, tables_dir: str, num_songs: int = 10, seed: int = SEED) -> DataFrame:
    """For every market, playlists of new and of little-known tracks that the ensemble predicts are liked."""
    fitted_model, _ = fitted(spark, tables_dir)
    items = tables.catalog_items(spark, tables_dir)
    tagged = items.where("is_new or is_hipster").select(track_id("uri").alias("uri"))
    pool = catalog_jobs.written_candidates(spark, tables_dir).join(tagged, "uri", "left_semi")
    liked = evaluation.keep_liked(model.score(fitted_model, pool, keep=["track", "artist", "uri"]))
    return catalog.market_playlists(liked.select("track", "artist", "uri"), items, num_songs, seed)


def similar_tracks(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For each of the most-played tracks of the training table, the closest catalogue tracks by audio character."""
    favourites = lookup_jobs.written_training_table(spark, tables_dir).where("popularity = 1")
    return catalog.similar_tracks(favourites, catalog_jobs.written_candidates(spark, tables_dir), MODEL_FEATURES, n)


def predict_genres(spark: SparkSession, tables_dir: str, rows_per_partition: int = 20_000, max_depth: int = 8,
                   **params) -> DataFrame:
    """The genre of catalogue tracks, predicted from their audio features.

    The ensemble is trained on 82 % of the tracks whose genre is known.  All others are predicted: the
    held-out ones, whose ``genre`` shows how good the model is, and those without a genre.  Trees end at
    ``max_depth``: every node keeps counts for each genre, so growing trees to the last track would take
    most of the time.  ``params`` go to the ensemble (``trees``, ``max_iter``, ...).
    """
    pool = catalog_jobs.written_candidates(spark, tables_dir)
    known = split.with_split(pool.where(F.col("genre").isNotNull()), "uri", TRAIN_SIZE, SEED)
    path = write_parquet_table(known, run_dir(spark, "genre_training"))
    known = spark.read.schema(known.schema).parquet(path)
    train = known.where("is_train")
    partitions = 1 + train.count() // rows_per_partition
    fitted_model = model.fit_ensemble(train, MODEL_FEATURES, "genre", order_by="uri", layout_partitions=partitions,
                                      large=partitions > 1, max_depth=max_depth, **params)
    unseen = known.where("not is_train").drop("is_train").unionByName(pool.where(F.col("genre").isNull()))
    return (model.predict_class(fitted_model, unseen, keep=["uri", "genre"])
            .select("uri", "genre", F.col("prediction").alias("predicted_genre"), "probability"))


def soft_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft voting checked with stand-in member probabilities: energy and danceability."""
    training = lookup_jobs.written_training_table(spark, tables_dir)
    voted = evaluation.soft_vote(training.select(KEY, "energy", "danceability"),
                                 ["energy", "danceability"])
    return voted.select(KEY, "probability", "prediction")


def _rule_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    training = lookup_jobs.written_training_table(spark, tables_dir)
    return training.select("popularity", (F.col("energy") > 0.5).cast("int").alias("prediction"))


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of a stand-in rule (energy above 0.5 means popular) on the training table."""
    return evaluation.accuracy(_rule_scored(spark, tables_dir), "popularity", "prediction")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class report of the stand-in rule's predictions."""
    return evaluation.classification_report(_rule_scored(spark, tables_dir), "popularity", "prediction")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix of the stand-in rule's predictions."""
    return evaluation.confusion_matrix(_rule_scored(spark, tables_dir), "popularity", "prediction")
