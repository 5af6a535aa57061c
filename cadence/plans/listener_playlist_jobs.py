"""Personal playlists for every listener in one job.

Per listener: label the listener's own most- and least-played tracks, attach
audio features, fit the listener's own two-member ensemble
(:mod:`cadence.operators.listener_models`), score tracks of the listener's
favourite genre, and keep up to ``num_songs`` distinct liked tracks.

The tracks of a genre stand on shelves of about ``PER_SHELF`` tracks, drawn by
hash, so that any track can be recommended.  A listener starts at a shelf of
their own; those still short of songs go on to more and more further shelves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import md5_hex, track_id
from cadence.operators import catalog, listener_models, listening
from cadence.operators import popularity as pop
from cadence.operators.ranking import top_n
from cadence.plans import lookup_jobs, tables, written
from cadence.schemas import MODEL_FEATURES
from cadence.session import shared_dir

#: Tracks of a genre that a listener scores at a time.
PER_SHELF = 200


def listener_training(plays: DataFrame, audio: DataFrame, topn: int = 10) -> DataFrame:
    """Each listener's labelled tracks with the twelve model features, complete rows only."""
    labelled = pop.label_popularity(plays, topn, by=["listener_id"])
    with_audio = labelled.withColumn("track_id", track_id("track_uri")).join(audio, "track_id", "inner")
    cond = F.lit(True)
    for f in MODEL_FEATURES:
        cond &= F.col(f).isNotNull()
    return with_audio.where(cond).select("listener_id", pop.KEY, "popularity", *MODEL_FEATURES)


def favourite_genres(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Each listener's most-played artist genre (ties broken by genre name)."""
    mix = listening.genre_mix_by_listener(plays, genres)
    best = top_n(mix, [F.col("plays").desc(), F.col("genre").asc()], 1, by=["listener_id"])
    return best.select("listener_id", "genre")


def shelves(candidates: DataFrame, per_shelf: int = PER_SHELF) -> DataFrame:
    """Candidate tracks with a genre, each with its ``shelf`` and the genre's number of shelves."""
    tracks = candidates.where(F.col("genre").isNotNull())
    sizes = tracks.groupBy("genre").agg(F.ceil(F.count(F.lit(1)) / per_shelf).alias("n_shelves"))
    return tracks.join(sizes, "genre").withColumn("shelf", F.pmod(F.xxhash64("uri"), F.col("n_shelves")))


def browse(listeners: DataFrame, stock: DataFrame, first: int, last: int, seed: int) -> DataFrame:
    """The tracks on each listener's shelves number ``first`` to ``last - 1``, counted from their own start."""
    sizes = stock.select("genre", "n_shelves").distinct()
    steps = F.sequence(F.lit(first).cast("long"), F.least(F.lit(last), F.col("n_shelves")) - 1)
    start = F.pmod(F.xxhash64(F.lit(seed), "listener_id"), F.col("n_shelves"))
    visits = listeners.join(sizes, "genre").where(F.col("n_shelves") > first).select(
        "listener_id", "genre",
        F.explode(F.transform(steps, lambda step: F.pmod(start + step, F.col("n_shelves")))).alias("shelf"))
    return visits.join(stock.drop("n_shelves"), ["genre", "shelf"])


def liked_tracks(params: DataFrame, listeners: DataFrame, stock: DataFrame, num_songs: int, seed: int) -> DataFrame:
    """Tracks that the listeners' models like: ``num_songs`` or more each, or all that their genre has.

    Each step visits four times as many shelves as the one before, for the listeners still short of songs.
    """
    sizes = stock.select("genre", "n_shelves").distinct()
    found, short, first, last = None, listeners, 0, 1
    while found is None or not short.isEmpty():
        scored = listener_models.score(params, browse(short, stock, first, last, seed), "listener_id")
        liked = scored.where(F.col("prediction") == 1).select(
            "listener_id", "track", "artist", "uri", "genre", "probability").checkpoint(eager=True)
        found = liked if found is None else found.union(liked)
        first, last = last, last + 4 * (last - first)
        served = found.groupBy("listener_id").count().where(F.col("count") >= num_songs)
        short = (short.join(served, "listener_id", "left_anti")
                 .join(sizes.where(F.col("n_shelves") > first), "genre", "left_semi")
                 .select(*listeners.columns).checkpoint(eager=True))
    return found


def playlists(plays: DataFrame, genres: DataFrame, audio: DataFrame, stock: DataFrame, topn: int = 10,
              num_songs: int = 10, seed: int = 42) -> DataFrame:
    """Up to ``num_songs`` liked tracks per listener from their own model and favourite genre.

    ``genres`` (per artist name), ``audio`` (per track id) and ``stock`` (from
    :func:`shelves`) are best read from written tables: joins then shuffle both
    sides, and adaptive execution can split a popular track or shelf.  A listener
    has fewer songs only if their whole genre holds no more liked tracks.
    """
    # Checkpoints in the shared folder: the history is scanned and ranked once,
    # although the parameters and the listeners' genres are read several times.
    shared_dir(plays.sparkSession)
    training = listener_training(plays, audio, topn).checkpoint(eager=True)
    params = listener_models.fit(training, "listener_id").checkpoint(eager=True)
    chosen = favourite_genres(plays, genres).join(params.select("listener_id"), "listener_id").checkpoint(eager=True)

    order = [md5_hex(seed, F.concat(F.col("listener_id").cast("string"), F.lit(":"), F.col("uri"))).asc(),
             F.col("uri").asc()]
    return top_n(liked_tracks(params, chosen, stock, num_songs, seed), order, num_songs, by=["listener_id"]).select(
        "listener_id", "rank", "track", "artist", "uri", "genre", "probability")


def playlists_per_listener(spark: SparkSession, tables_dir: str, topn: int = 10, num_songs: int = 10,
                           seed: int = 42) -> DataFrame:
    """Label, train and build a playlist for every listener, in one job."""
    stock = written.once(spark, tables_dir, "playlist_shelves", lambda: shelves(catalog.candidate_tracks(
        tables.catalog_items(spark, tables_dir), lookup_jobs.reduced_features(spark, tables_dir),
        lookup_jobs.reduced_means(spark, tables_dir))))
    return playlists(tables.plays(spark, tables_dir), lookup_jobs.reduced_genres(spark, tables_dir),
                     lookup_jobs.reduced_audio(spark, tables_dir), stock, topn, num_songs, seed)
