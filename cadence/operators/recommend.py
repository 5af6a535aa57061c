"""Recommending unplayed tracks to every listener from what listeners with similar taste play.

Taste is learned by alternating least squares on play counts (MLlib's ``ALS`` with implicit
feedback): listeners and tracks get factors whose product says how well they suit each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.popularity import KEY
from cadence.operators.ranking import top_n

# Rows per block of the factorisation, so that blocks grow in number, not in size.
PLAYS_PER_BLOCK = 2_000_000

# Every group of listeners gets a copy of all tracks' factors, so groups are few, and more only when they grow large.
GROUPS = 32
LISTENERS_PER_GROUP = 20_000

# Scores that a task holds in memory at a time.
SCORES_AT_ONCE = 1_000_000


def numbered(values: DataFrame, column: str, number: str, buckets: int = 4_096) -> DataFrame:
    """The distinct non-null values of ``column`` with numbers 0, 1, ... that depend on the values alone.

    Values are numbered within hash buckets, each starting where the one before ended, so no task
    sees all of them.  The broadcast table of starts has at most ``buckets`` rows.
    """
    distinct = (values.select(column).where(F.col(column).isNotNull()).distinct()
                .withColumn("_bucket", F.pmod(F.xxhash64(column), F.lit(buckets))))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = distinct.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size")).select(
        "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(column)) - 1
    return (distinct.join(F.broadcast(starts), "_bucket")
            .select(column, (F.col("_start") + within).cast("int").alias(number)))


def rate_plays(counts: DataFrame) -> DataFrame:
    """``user``, ``item`` and ``rating`` per counted (listener, track), beside the names they stand for.

    The rating grows with the logarithm of the count, so that one track on repeat does not outweigh
    everything else.
    """
    users, items = numbered(counts, "listener_id", "user"), numbered(counts, KEY, "item")
    return (counts.join(users, "listener_id").join(items, KEY)
            .select("listener_id", KEY, "user", "item", F.log1p("track_listen_count").cast("float").alias("rating")))


def _merge(best: tuple[np.ndarray, np.ndarray], user: np.ndarray, item: np.ndarray, score: np.ndarray) -> None:
    """Put new items into the best lists (``items, scores``, one row per user) of the users they are for."""
    items, scores = best
    n, users = items.shape[1], np.unique(user)
    user = np.concatenate((np.repeat(users, n), user))
    item = np.concatenate((items[users].ravel(), item))
    score = np.concatenate((scores[users].ravel(), score))
    order = np.lexsort((item, -score, user))
    user = user[order]
    place = np.arange(len(user)) - np.searchsorted(user, user)
    kept = place < n
    items[user[kept], place[kept]] = item[order][kept]
    scores[user[kept], place[kept]] = score[order][kept]


def _best_unplayed(batches: Iterator[pd.DataFrame], n: int) -> Iterator[pd.DataFrame]:
    """The ``n`` best unplayed items of each user; users come first, then all items by falling length."""
    waiting, users = [], None
    for batch in batches:
        is_user = np.isinf(batch["length"].to_numpy())
        if is_user.any():
            waiting.append(batch[is_user])
        batch = batch[~is_user]
        if not waiting or batch.empty:
            continue
        if users is None:
            users = pd.concat(waiting, ignore_index=True)
            tastes = np.stack(users["factors"]).astype(np.float64)
            lengths = np.linalg.norm(tastes, axis=1)
            played = np.concatenate(users["played"].to_list())
            order = np.argsort(played, kind="stable")
            played, player = played[order], np.repeat(np.arange(len(users)), users["played"].map(len))[order]
            best = np.full((len(users), n), -1), np.full((len(users), n), -np.inf, dtype=np.float32)
        step = min(1_000, max(1, SCORES_AT_ONCE // len(users)))
        for first in range(0, len(batch), step):
            part = batch.iloc[first:first + step]
            # No score exceeds the product of both lengths, so users with better lists are done.
            open_users = np.flatnonzero(lengths * part["length"].iloc[0] * (1 + 1e-6) >= best[1][:, -1])
            if not len(open_users):
                break
            # Sums of doubles, rounded to floats: items with equal factors get equal scores.
            scores = (tastes[open_users] @ np.stack(part["factors"]).astype(np.float64).T).astype(np.float32)
            item = part["id"].to_numpy()
            begin, end = np.searchsorted(played, item), np.searchsorted(played, item, side="right")
            column = np.repeat(np.arange(len(item)), end - begin)
            at = np.arange(len(column)) - np.repeat(np.cumsum(end - begin) - end, end - begin)
            row = np.full(len(users), -1)
            row[open_users] = np.arange(len(open_users))
            row = row[player[at]]
            scores[row[row >= 0], column[row >= 0]] = -np.inf
            row, column = np.nonzero(scores > best[1][open_users, -1:])
            if len(row):
                _merge(best, open_users[row], item[column], scores[row, column])
    if users is not None:
        row, place = np.nonzero(best[0] >= 0)
        yield pd.DataFrame({"user": users["id"].to_numpy()[row], "item": best[0][row, place]})


def recommend_unplayed(rated: DataFrame, num_songs: int = 10, rank: int = 12, reg: float = 0.1,
                       alpha: float = 10.0, max_iter: int = 10, seed: int = 42) -> DataFrame:
    """Up to ``num_songs`` tracks per listener that they never played: ``listener_id, rank, track_artist, score``.

    ``rated`` comes from :func:`rate_plays` and must be a written table, since it is read many times.
    Listeners are dealt into groups.  The task of a group holds its listeners' factors and played tracks,
    goes through the factors of all tracks in turn and keeps ``num_songs`` unplayed ones per listener.  So
    the rows shuffled grow with the rated rows, not with listeners times tracks.  Equal scores go by track.
    """
    size = rated.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user").alias("users")).first()
    if not size["rows"]:
        return rated.select("listener_id", F.lit(0).alias("rank"), KEY, F.col("rating").cast("double").alias("score"))
    blocks = max(10, size["rows"] // PLAYS_PER_BLOCK)
    model = ALS(userCol="user", itemCol="item", ratingCol="rating", implicitPrefs=True, rank=rank, regParam=reg,
                alpha=alpha, maxIter=max_iter, seed=seed, numUserBlocks=blocks, numItemBlocks=blocks).fit(
        rated.select("user", "item", "rating"))

    groups = max(GROUPS, size["users"] // LISTENERS_PER_GROUP)
    played = rated.groupBy(F.col("user").alias("id")).agg(F.collect_list("item").alias("played"))
    users = model.userFactors.join(played, "id").select(
        F.pmod("id", F.lit(groups)).alias("group"), F.lit(float("inf")).alias("length"), "id",
        F.col("features").alias("factors"), "played")
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    items = model.itemFactors.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), length.alias("length"), "id",
        F.col("features").alias("factors"), F.lit(None).cast("array<int>").alias("played"))
    best = (users.unionByName(items).repartitionById(groups, F.col("group").cast("int")).drop("group")
            .sortWithinPartitions(F.col("length").desc(), "id")
            .mapInPandas(lambda batches: _best_unplayed(batches, max(1, num_songs)), "user int, item int"))
    listeners, tracks = rated.select("listener_id", "user").distinct(), rated.select(KEY, "item").distinct()
    score = F.aggregate(F.zip_with("taste", "sound", lambda x, y: x * y), F.lit(0).cast("float"), lambda total, x: total + x)
    sounds = model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("sound"))
    tastes = model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("taste"))
    scored = (best.join(tracks, "item").join(sounds, "item").join(tastes, "user")
              .select("user", KEY, score.cast("double").alias("score")))
    ranked = top_n(scored, [F.col("score").desc(), F.col(KEY).asc()], num_songs, by=["user"])
    return ranked.join(listeners, "user").select("listener_id", "rank", KEY, "score")
