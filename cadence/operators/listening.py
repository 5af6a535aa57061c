"""Listener, artist, track and calendar statistics over the whole history.

All of these are grouped aggregates with map-side partial aggregation.
Distinct counts plan as a two-level aggregate (first by group and value, then
by group), so a hot listener or artist is spread over many tasks.  Per-group
top-N uses :func:`cadence.operators.ranking.top_n`.  Joins to the lookup
tables are left to adaptive execution, which broadcasts a lookup it measures as
small and splits hot partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import track_id, track_key, utc_month, utc_year
from cadence.operators.popularity import ARTIST, KEY, TITLE, drop_unnamed_plays
from cadence.operators.ranking import top_n

MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_MICROS = 24 * MICROS_PER_HOUR

# Audio fields averaged in listener and yearly profiles.
PROFILE_AUDIO_FIELDS = ["danceability", "energy", "valence", "acousticness"]


def _named_with_ts(plays: DataFrame) -> DataFrame:
    return drop_unnamed_plays(plays).where(F.col("ts").isNotNull()).withColumn("year", utc_year("ts"))


def with_genre(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Named plays joined to their artist's genre; plays without a genre dropped."""
    lookup = genres.where(F.col("genre").isNotNull()).select(F.col("query").alias(ARTIST), "genre")
    return plays.join(lookup, on=ARTIST, how="inner")


def genre_mix_by_listener(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Plays per (listener, genre) and each genre's share of the listener's genre-tagged plays.

    The share's denominator is a window over the already aggregated rows, so a
    listener's partition holds one row per genre, not their plays.
    """
    by_artist = drop_unnamed_plays(plays).groupBy("listener_id", ARTIST).agg(F.count(F.lit(1)).alias("plays"))
    counts = with_genre(by_artist, genres).groupBy("listener_id", "genre").agg(F.sum("plays").alias("plays"))
    total = F.sum("plays").over(Window.partitionBy("listener_id"))
    return counts.withColumn("share", F.col("plays") / total)


def audio_profile(plays: DataFrame, features: DataFrame, by: list[str]) -> DataFrame:
    """Counted plays and mean audio fields per group; each play weighs once.

    Plays are counted per group and track before the lookup is joined, so the join
    carries one row per track of a group.  A null field leaves its plays out of the mean.
    """
    per_track = plays.groupBy(*by, track_id("track_uri").alias("track_id")).agg(
        F.count(F.lit(1)).alias("plays"))
    audio = features.where(F.col("has_features")).select("track_id", *PROFILE_AUDIO_FIELDS)

    def mean(field: str) -> Column:
        weight = F.sum(F.when(F.col(field).isNotNull(), F.col("plays")))
        return F.try_divide(F.sum(F.col(field) * F.col("plays")), weight).alias(field)

    return (per_track.join(audio, "track_id", "inner").groupBy(*by)
            .agg(F.sum("plays").alias("total"), *map(mean, PROFILE_AUDIO_FIELDS))
            .select(*by, F.col("total").alias("plays"), *PROFILE_AUDIO_FIELDS))


def listener_audio_profile(plays: DataFrame, features: DataFrame) -> DataFrame:
    """Each listener's average audio character over everything they played."""
    return audio_profile(drop_unnamed_plays(plays), features, ["listener_id"])


def yearly_feature_trend(plays: DataFrame, features: DataFrame) -> DataFrame:
    """Average audio character of all plays in each UTC calendar year."""
    return audio_profile(_named_with_ts(plays), features, ["year"])


def artist_listener_reach(plays: DataFrame) -> DataFrame:
    """Per artist: plays, distinct listeners and the UTC year of the first play."""
    named = drop_unnamed_plays(plays).where(F.col(ARTIST).isNotNull())
    return (named.groupBy(F.col(ARTIST).alias("artist"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.countDistinct("listener_id").alias("listeners"),
                 F.min("ts").alias("first_ts"))
            .select("artist", "plays", "listeners", utc_year("first_ts").alias("first_year")))


def listener_year_summary(plays: DataFrame) -> DataFrame:
    """Per (listener, year): plays, distinct tracks, distinct artists, total ms played."""
    dated = _named_with_ts(plays)
    return (dated.groupBy("listener_id", "year")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.countDistinct(track_key()).alias("tracks"),
                 F.countDistinct(ARTIST).alias("artists"),
                 F.sum("ms_played").cast("long").alias("ms_played")))


def top_tracks_per_listener(plays: DataFrame, topn: int = 10) -> DataFrame:
    """Each listener's ``topn`` most-played track keys, ranked."""
    keyed = drop_unnamed_plays(plays).withColumn(KEY, track_key()).where(F.col(KEY).isNotNull())
    counts = keyed.groupBy("listener_id", KEY).agg(F.count(F.lit(1)).alias("plays"))
    ranked = top_n(counts, [F.col("plays").desc(), F.col(KEY).asc()], topn, by=["listener_id"])
    return ranked.select("listener_id", "rank", KEY, "plays")


def top_artists_per_listener_year(plays: DataFrame, topn: int = 5) -> DataFrame:
    """Each listener's ``topn`` most-played artists in each UTC year, ranked."""
    dated = _named_with_ts(plays).where(F.col(ARTIST).isNotNull())
    counts = (dated.groupBy("listener_id", "year", F.col(ARTIST).alias("artist"))
              .agg(F.count(F.lit(1)).alias("plays")))
    ranked = top_n(counts, [F.col("plays").desc(), F.col("artist").asc()], topn,
                   by=["listener_id", "year"])
    return ranked.select("listener_id", "year", "rank", "artist", "plays")


def rerelease_groups(plays: DataFrame) -> DataFrame:
    """Track keys whose plays carry at least two distinct track ids."""
    keyed = drop_unnamed_plays(plays).withColumn(KEY, track_key()).where(F.col(KEY).isNotNull())
    return (keyed.groupBy(KEY)
            .agg(F.countDistinct(track_id("track_uri")).alias("ids"),
                 F.count(F.lit(1)).alias("plays"))
            .where(F.col("ids") >= 2))


def key_collisions(plays: DataFrame) -> DataFrame:
    """Track keys formed by at least two distinct (title, artist) pairs."""
    named = drop_unnamed_plays(plays).where(F.col(ARTIST).isNotNull()).withColumn(KEY, track_key())
    return (named.groupBy(KEY)
            .agg(F.countDistinct(TITLE, ARTIST).alias("pairs"), F.count(F.lit(1)).alias("plays"))
            .where(F.col("pairs") >= 2))


def new_tracks_by_listener_year(plays: DataFrame) -> DataFrame:
    """Per (listener, year), how many track keys the listener first played that year."""
    keyed = (drop_unnamed_plays(plays).where(F.col("ts").isNotNull())
             .withColumn(KEY, track_key()).where(F.col(KEY).isNotNull()))
    firsts = keyed.groupBy("listener_id", KEY).agg(F.min("ts").alias("first_ts"))
    return (firsts.groupBy("listener_id", utc_year("first_ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("new_tracks")))


def track_play_span(plays: DataFrame) -> DataFrame:
    """Per track id (any play with a URI): first and last play, plays and listeners."""
    with_uri = plays.where(F.col("track_uri").isNotNull())
    return (with_uri.groupBy(track_id("track_uri").alias("track_id"))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("plays"), F.countDistinct("listener_id").alias("listeners")))


def genre_plays_by_year(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Plays and distinct listeners per (UTC year, artist genre)."""
    by_artist = _named_with_ts(plays).groupBy("year", ARTIST, "listener_id").agg(F.count(F.lit(1)).alias("plays"))
    return (with_genre(by_artist, genres).groupBy("year", "genre")
            .agg(F.sum("plays").alias("plays"), F.countDistinct("listener_id").alias("listeners")))


def late_play_report(plays: DataFrame) -> DataFrame:
    """Per UTC month of play: plays, plays logged more than 24 hours late, longest delay in hours."""
    dated = plays.where(F.col("ts").isNotNull())
    delay = F.unix_micros("logged_at") - F.unix_micros("ts")
    return (dated.groupBy(utc_month("ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count(F.when(delay > F.lit(LATE_AFTER_MICROS), F.lit(1))).alias("late_plays"),
                 (F.max(delay) / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours")))


def skip_rate_by_track(plays: DataFrame) -> DataFrame:
    """Per track key: plays, plays with a known skip flag, skipped plays and the skip share.

    The flag is missing on many rows, so the share is over plays whose flag is
    known; it is null when no play of the key has one.
    """
    keyed = drop_unnamed_plays(plays).withColumn(KEY, track_key()).where(F.col(KEY).isNotNull())
    return (keyed.groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count("skipped").alias("known_skip_flag"),
                 F.count(F.when(F.col("skipped"), F.lit(1))).alias("skipped"))
            .withColumn("skip_rate", F.try_divide(F.col("skipped").cast("double"),
                                                  F.col("known_skip_flag"))))


def listening_by_hour(plays: DataFrame) -> DataFrame:
    """Per UTC hour of day: named plays, distinct listeners and total time played."""
    dated = drop_unnamed_plays(plays).where(F.col("ts").isNotNull())
    micros_in_day = F.pmod(F.unix_micros("ts"), F.lit(86_400_000_000))
    hour = F.floor(micros_in_day / F.lit(MICROS_PER_HOUR)).cast("int")
    return (dated.groupBy(hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("listener_id").alias("listeners"),
                 F.sum("ms_played").cast("long").alias("ms_played")))
