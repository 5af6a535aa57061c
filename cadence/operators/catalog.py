"""Catalogue search: filters, single-letter wildcard patterns, seeded draws and offset picks.

A search pattern is one letter ``x`` in one of three shapes: ``%x`` (name ends
with x), ``x%`` (starts with x) and ``%x%`` (contains x), matched against the
lower-cased name.  Instead of joining every item to all 78 patterns with a
``LIKE`` (a nested-loop join), each item *emits* the patterns it matches: its
first letter, its last letter and the set of letters it contains.  That is a
narrow ``explode``, linear in the catalogue, and the resulting (pattern, item)
table joins to draws on equality.

Random draws are seeded: each draw's letter, shape, item type and offset come
from ``md5('<seed>:<field>:<draw_id>')``, so the same seed gives the same draws
on any cluster.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import md5_hex, seeded_choice, track_id
from cadence.operators.ranking import top_n
from cadence.operators.split import standardize, training_statistics

# Shapes of a single-letter search pattern, by draw number.
PATTERN_SHAPES = ["%{}", "{}%", "%{}%"]

# The largest result offset a search accepts.
MAX_OFFSET = 1000

LETTERS = string.ascii_lowercase


def all_patterns() -> list[str]:
    """The 78 single-letter patterns: three shapes for each letter a-z."""
    return [shape.format(letter) for letter in LETTERS for shape in PATTERN_SHAPES]


def _lower_eq(column: str, value: str) -> Column:
    return F.lower(F.col(column)) == F.lit(value.lower())


def filter_catalog(items: DataFrame, types: Sequence[str] = ("track",), market: str | None = None,
                   artist: str | None = None, album: str | None = None, track: str | None = None,
                   year: int | None = None, genre: str | None = None, isrc: str | None = None,
                   upc: str | None = None, tag_hipster: bool | None = None,
                   tag_new: bool | None = None) -> DataFrame:
    """Items passing every filter that is set; one row per distinct uri.

    Text filters compare lower-cased values; ``artist`` matches any listed
    artist; ``market`` must be listed in ``markets``; tags compare exactly.  A
    null field never matches a set filter.
    """
    cond = F.col("item_type").isin(list(types))
    if market is not None:
        cond &= F.coalesce(F.array_contains("markets", F.lit(market)), F.lit(False))
    if artist is not None:
        wanted = artist.lower()
        cond &= F.coalesce(F.exists("artists", lambda a: F.lower(a.getField("name")) == F.lit(wanted)),
                           F.lit(False))
    for column, value in [("album", album), ("name", track), ("genre", genre), ("isrc", isrc),
                          ("upc", upc)]:
        if value is not None:
            cond &= F.coalesce(_lower_eq(column, value), F.lit(False))
    if year is not None:
        cond &= F.coalesce(F.col("release_year") == F.lit(year), F.lit(False))
    for column, value in [("is_hipster", tag_hipster), ("is_new", tag_new)]:
        if value is not None:
            cond &= F.coalesce(F.col(column) == F.lit(bool(value)), F.lit(False))
    return items.where(cond).dropDuplicates(["uri"])


def distinct_items(items: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """One row per uri (catalogue copies collapse), optionally of some item types."""
    if types is not None:
        items = items.where(F.col("item_type").isin(list(types)))
    return items.dropDuplicates(["uri"])


def _no_patterns() -> Column:
    return F.array().cast("array<string>")


def _is_letter(c: Column) -> Column:
    return c.rlike("^[a-z]$")


def matched_patterns(items: DataFrame) -> DataFrame:
    """One row per (pattern, item) whose lower-cased name matches the pattern.

    Keeps the item's columns and adds ``pattern``.  Leading or trailing spaces
    count (a name ending in a space ends with no letter); accented letters are
    not plain letters.
    """
    lowered = F.lower(F.col("name"))
    letters = F.array_distinct(F.filter(F.split(lowered, ""), _is_letter))
    first = F.substring(lowered, 1, 1)
    last = F.substring(lowered, -1, 1)
    patterns = F.concat(
        F.transform(letters, lambda c: F.concat(F.lit("%"), c, F.lit("%"))),
        F.when(_is_letter(first), F.array(F.concat(first, F.lit("%")))).otherwise(_no_patterns()),
        F.when(_is_letter(last), F.array(F.concat(F.lit("%"), last))).otherwise(_no_patterns()))
    return items.select("*", F.explode(patterns).alias("pattern"))


def draw_columns(row_id: str | Column, seed: int = 42, types: Sequence[str] = ("track",),
                 offset_min: int = 0, offset_max: int = 20) -> list[Column]:
    """Seeded letter, pattern, item type and offset columns for draws identified by ``row_id``.

    Offsets lie in ``[offset_min, offset_max]`` (both inclusive); an
    ``offset_max`` above 1000 is refused, as the search service refuses it.
    """
    if offset_max > MAX_OFFSET:
        raise ValueError(f"offset_max must be at most {MAX_OFFSET}")
    if offset_min < 0 or offset_min > offset_max:
        raise ValueError("need 0 <= offset_min <= offset_max")
    if not types:
        raise ValueError("at least one item type is needed")
    letter = F.substring(F.lit(LETTERS), seeded_choice(seed, "letter", row_id, 26) + 1, 1)
    shape = seeded_choice(seed, "shape", row_id, len(PATTERN_SHAPES))
    pattern = (F.when(shape == 0, F.concat(F.lit("%"), letter))
               .when(shape == 1, F.concat(letter, F.lit("%")))
               .otherwise(F.concat(F.lit("%"), letter, F.lit("%"))))
    type_choice = F.element_at(F.array(*[F.lit(t) for t in types]),
                               seeded_choice(seed, "type", row_id, len(types)) + 1)
    offset = F.lit(offset_min) + seeded_choice(seed, "offset", row_id, offset_max - offset_min + 1)
    return [letter.alias("letter"), pattern.alias("pattern"), type_choice.alias("item_type"),
            offset.cast("int").alias("offset")]


def random_draws(spark: SparkSession, n: int, seed: int = 42, types: Sequence[str] = ("track",),
                 offset_min: int = 0, offset_max: int = 20) -> DataFrame:
    """``n`` seeded search draws: draw_id, letter, pattern, item_type and offset."""
    columns = draw_columns("draw_id", seed, types, offset_min, offset_max)
    return spark.range(n).withColumnRenamed("id", "draw_id").select("draw_id", *columns)


def pick_at_offset(items: DataFrame, draws: DataFrame, max_offset: int | None = None) -> DataFrame:
    """For each draw, the item at its zero-based ``offset`` among matches ordered by uri.

    Matches are the distinct items of the draw's type whose name matches its
    pattern.  Only the first ``max_offset + 1`` matches of each (pattern, type)
    are ranked, which bounds every group however common its letter is.  A draw
    whose offset is beyond its matches returns no row.
    """
    if max_offset is None:
        max_offset = draws.agg(F.max("offset")).first()[0] or 0
    ranked = ranked_matches(items, max_offset)
    picks = draws.withColumn("match_rank", F.col("offset") + 1)
    return ranked.join(picks, ["pattern", "item_type", "match_rank"], "inner")


def candidate_tracks(items: DataFrame, features: DataFrame, means: DataFrame) -> DataFrame:
    """Catalogue tracks with display fields and the twelve model features.

    ``track`` is the name, ``artist`` the first credited artist, ``uri`` the bare
    id.  Only candidates whose artist and twelve features are all present remain.
    """
    tracks = distinct_items(items, ["track"]).select(
        F.col("name").alias("track"),
        F.try_element_at("artists", F.lit(1)).getField("name").alias("artist"),
        track_id("uri").alias("uri"), "genre")
    feats = features.where(F.col("has_features")).select(
        F.col("track_id").alias("uri"), "danceability", "energy", "speechiness", "acousticness",
        "instrumentalness", "liveness", "valence")
    joined = tracks.join(feats, "uri", "inner").join(means.withColumnRenamed("track_id", "uri"), "uri",
                                                     "inner")
    columns = ["track", "artist", "uri", "genre", "danceability", "energy", "speechiness",
               "acousticness", "instrumentalness", "liveness", "valence", "mean_bar_duration",
               "mean_pitches", "mean_max_loudness", "mean_timbre", "mean_tatums"]
    required = [c for c in columns if c not in ("track", "uri", "genre")]
    cond = F.lit(True)
    for c in required:
        cond &= F.col(c).isNotNull()
    return joined.where(cond).select(*columns)


def pick_playlist(liked: DataFrame, num_songs: int = 10, seed: int = 42) -> DataFrame:
    """Up to ``num_songs`` distinct (track, artist, uri) rows, chosen by seeded digest of uri."""
    distinct = liked.select("track", "artist", "uri").distinct()
    return (distinct.orderBy(md5_hex(seed, F.col("uri")), "uri", "track", "artist")
            .limit(num_songs))


def ranked_matches(items: DataFrame, max_offset: int, by: Sequence[str] = ()) -> DataFrame:
    """The first ``max_offset + 1`` matches by uri of every (``by``, pattern, item type).

    At most 78 patterns times ``max_offset + 1`` rows per item type and ``by``
    value, whatever the catalogue size.
    """
    matches = matched_patterns(distinct_items(items))
    return top_n(matches, [F.col("uri").asc()], max_offset + 1, by=[*by, "pattern", "item_type"],
                 rank_col="match_rank")


def genre_shelves(items: DataFrame, draws: DataFrame, max_offset: int = 20) -> DataFrame:
    """For every genre, the items that the draws find in it: ``genre, uri, item_type, name``.

    The first ``max_offset + 1`` matches of each genre, pattern and type are ranked and joined to
    the draws on pattern, type and place, so draws and items are never paired up.  Genres are
    compared in lower case; an item found by several draws appears once.
    """
    by_genre = items.where(F.col("genre").isNotNull()).withColumn("genre", F.lower("genre"))
    places = draws.select("pattern", "item_type", (F.col("offset") + 1).alias("match_rank")).distinct()
    return (ranked_matches(by_genre, max_offset, by=["genre"])
            .join(places, ["pattern", "item_type", "match_rank"], "left_semi")
            .select("genre", "uri", "item_type", "name").distinct())


def market_playlists(liked: DataFrame, items: DataFrame, num_songs: int = 10, seed: int = 42) -> DataFrame:
    """For every market and tag, up to ``num_songs`` liked tracks: ``market, tag, track, artist, uri``.

    ``liked`` holds ``track, artist, uri``, each track once, however many markets list it.  A track is
    then dealt out to its markets and tags, and every task keeps only its best ``num_songs`` of each.
    """
    tags = F.array_compact(F.array(F.when(F.col("is_new"), F.lit("new")), F.when(F.col("is_hipster"), F.lit("hipster"))))
    offers = distinct_items(items, ["track"]).select(
        track_id("uri").alias("uri"), F.array_compact(F.array_distinct("markets")).alias("markets"), tags.alias("tags"))
    listed = (liked.join(offers, "uri").select("track", "artist", "uri", "tags", F.explode("markets").alias("market"))
              .select("track", "artist", "uri", "market", F.explode("tags").alias("tag")))
    order = [md5_hex(seed, F.col("uri")).asc(), F.col("uri").asc(), F.col("track").asc(), F.col("artist").asc()]
    return top_n(listed, order, num_songs, by=["market", "tag"]).select("market", "tag", "track", "artist", "uri")


def similar_tracks(favourites: DataFrame, pool: DataFrame, features: Sequence[str], n: int = 10) -> DataFrame:
    """For each favourite, the ``n`` tracks of ``pool`` whose features lie closest to its own.

    Features are z-scored over the pool; distances are Euclidean, and equal ones go by ``uri``.  The track
    whose ``uri`` is the favourite's ``track_id`` is left out.  ``favourites`` must be few (the labelled
    tracks are, by their parameter), since they are broadcast.  The pool is dealt into batches: ``n`` batches
    whose nearest tracks lie within some distance hold ``n`` tracks within it.  Pairs further apart are
    dropped as they are made, so only a few per favourite are sorted.
    """
    stats = training_statistics(pool, features, flag=None)
    batches = max(64, 4 * n)
    given = (standardize(pool, stats, keep=["uri", "track", "artist"])
             .withColumn("batch", F.pmod(F.hash("uri"), F.lit(batches))))
    wanted = standardize(favourites, stats, keep=["track_artist", "track_id"]).select(
        "track_artist", "track_id", *[F.col(f).alias(f"wanted_{f}") for f in features])
    apart = [F.col(f) - F.col(f"wanted_{f}") for f in features]
    distance = F.sqrt(sum((d * d for d in apart), F.lit(0.0)))

    def pairs(wanted: DataFrame) -> DataFrame:
        everywhere = wanted.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
        return (given.join(F.broadcast(everywhere), "batch").where(~F.col("uri").eqNullSafe(F.col("track_id")))
                .withColumn("distance", distance))

    nearest = pairs(wanted).groupBy("track_artist", "batch").agg(F.min("distance").alias("distance"))
    # Null where fewer than n batches hold a track; then all pairs stay.
    bounds = nearest.groupBy(F.col("track_artist").alias("key")).agg(
        F.get(F.sort_array(F.collect_list("distance")), F.lit(n - 1)).alias("bound"))
    bounded = wanted.join(F.broadcast(bounds), F.col("track_artist").eqNullSafe(F.col("key")))
    near = pairs(bounded).where(F.col("bound").isNull() | (F.col("distance") <= F.col("bound")))
    closest = top_n(near, [F.col("distance").asc(), F.col("uri").asc()], n, by=["track_artist"])
    return closest.select("track_artist", "rank", "uri", "track", "artist", "distance")
