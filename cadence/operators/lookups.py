"""Reducing the lookup responses and joining them to tracks and plays.

The lookup tables stand in for remote calls (artist search, audio features,
audio analysis), so each can hold repeated fetches and identical copies.  Each
is first reduced to one row per key with an ordinary aggregate (``max`` over a
struct picks the latest fetch), which combines map-side and never gathers a
key's rows in one task.

When only a few keys are needed (the labelled tracks), the lookups are first
semi-joined to those keys, so the expensive array reductions run only on rows
that can match.  The key set is bounded by the labelling parameter, which is
what makes broadcasting it safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions import array_mean, first_genre, nested_array_mean, track_id
from cadence.schemas import ANALYSIS_MEANS, AUDIO_FEATURE_FIELDS, TRAINING_COLUMNS

ARTIST = "master_metadata_album_artist_name"

# Audio fields carried onto every enriched play.
PLAY_AUDIO_FIELDS = ["danceability", "energy", "valence", "acousticness", "tempo"]


def only_keys(lookup: DataFrame, lookup_key: str, keys: DataFrame, key: str,
              bounded: bool = False) -> DataFrame:
    """Rows of ``lookup`` whose ``lookup_key`` occurs in ``keys[key]`` (a semi join).

    ``bounded=True`` declares that ``keys`` has a size bound set by a parameter
    (such as the number of labelled tracks) and broadcasts it; otherwise the
    join strategy is left to adaptive execution, which broadcasts only after
    measuring the side at run time.
    """
    wanted = keys.select(F.col(key).alias(lookup_key)).where(F.col(lookup_key).isNotNull()).distinct()
    if bounded:
        wanted = F.broadcast(wanted)
    return lookup.join(wanted, on=lookup_key, how="left_semi")


def artist_genre(artist_hits: DataFrame) -> DataFrame:
    """One genre per searched artist name: first genre of the first hit of the latest search.

    A null or empty genre list gives null even when later hits have genres.
    """
    latest_first_hit = F.max(F.struct(
        F.col("fetched_at").alias("fetched_at"),
        (-F.col("search_rank")).alias("neg_rank"),
        first_genre("genres").alias("genre")))
    return (artist_hits.groupBy("query").agg(latest_first_hit.alias("hit"))
            .select("query", F.col("hit.genre").alias("genre")))


def current_audio_features(track_features: DataFrame) -> DataFrame:
    """The latest audio-feature fetch per track id, flattened to one column per field."""
    latest = F.max(F.struct(F.col("fetched_at").alias("fetched_at"),
                            F.col("audio_features").alias("audio_features")))
    reduced = track_features.groupBy("track_id").agg(latest.alias("latest"))
    return reduced.select("track_id", F.col("latest.fetched_at").alias("fetched_at"),
                          *[F.col(f"latest.audio_features.{f}").alias(f) for f in AUDIO_FEATURE_FIELDS],
                          F.col("latest.audio_features").isNotNull().alias("has_features"))


def analysis_means(track_analysis: DataFrame) -> DataFrame:
    """Five unweighted means per track id from its audio analysis.

    The arrays are reduced row by row before any shuffle, so only five doubles
    per row cross the network; copies of a track then collapse in an aggregate.
    """
    means = track_analysis.select(
        "track_id",
        array_mean(F.col("bars.duration")).alias("mean_bar_duration"),
        nested_array_mean("segments", "pitches").alias("mean_pitches"),
        array_mean(F.col("segments.loudness_max")).alias("mean_max_loudness"),
        nested_array_mean("segments", "timbre").alias("mean_timbre"),
        array_mean(F.col("tatums.duration")).alias("mean_tatums"))
    reduced = means.groupBy("track_id").agg(
        F.max(F.struct(*[F.col(m) for m in ANALYSIS_MEANS])).alias("m"))
    return reduced.select("track_id", *[F.col(f"m.{m}").alias(m) for m in ANALYSIS_MEANS])


def attach_genre(labelled: DataFrame, genres: DataFrame) -> DataFrame:
    """Add ``genre`` by exact artist name; no hit gives null; row count unchanged."""
    lookup = genres.select(F.col("query").alias(ARTIST), "genre")
    return labelled.join(lookup, on=ARTIST, how="left").select(*labelled.columns, "genre")


def audio_columns(features: DataFrame, means: DataFrame) -> DataFrame:
    """Per track id with both lookups: the thirteen feature fields and five means."""
    present = features.where(F.col("has_features")).select("track_id", *AUDIO_FEATURE_FIELDS)
    return present.join(means, on="track_id", how="inner")


def attach_audio(tracks: DataFrame, features: DataFrame, means: DataFrame) -> DataFrame:
    """Add ``track_id``, the feature fields and the analysis means.

    A track whose id lacks either lookup keeps its row with all eighteen audio
    columns null.
    """
    keyed = tracks.withColumn("track_id", track_id("track_uri"))
    audio = audio_columns(features, means)
    return keyed.join(audio, on="track_id", how="left").select(
        *tracks.columns, "track_id", *AUDIO_FEATURE_FIELDS, *ANALYSIS_MEANS)


def missing_audio(tracks: DataFrame, features: DataFrame, track_analysis: DataFrame) -> DataFrame:
    """Tracks lacking usable audio: which lookup is missing for each.

    ``no_features``: no fetch, or a latest fetch with a null record.
    ``no_analysis``: no analysis row at all.
    """
    keyed = tracks.select("track_artist", track_id("track_uri").alias("track_id"))
    feats = features.select("track_id", F.col("has_features"))
    analysed = track_analysis.select("track_id").distinct().withColumn("has_analysis", F.lit(True))
    joined = keyed.join(feats, "track_id", "left").join(analysed, "track_id", "left")
    flagged = joined.select(
        "track_artist", "track_id",
        (~F.coalesce(F.col("has_features"), F.lit(False))).alias("no_features"),
        F.col("has_analysis").isNull().alias("no_analysis"))
    return flagged.where(F.col("no_features") | F.col("no_analysis"))


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null in any column."""
    condition = F.lit(True)
    for c in df.columns:
        condition = condition & F.col(c).isNotNull()
    return df.where(condition)


def training_table(labelled: DataFrame, artist_hits: DataFrame, track_features: DataFrame,
                   track_analysis: DataFrame, bounded: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Labelled tracks with genre, audio features and analysis means; complete rows only.

    The lookups are narrowed to the labelled artists and track ids first
    (``bounded``: the labelled set has a small fixed size and may be broadcast).
    ``keep`` names further columns of ``labelled`` to return.
    """
    ids = labelled.select(track_id("track_uri").alias("track_id"))
    hits = only_keys(artist_hits, "query", labelled, ARTIST, bounded)
    feats = current_audio_features(only_keys(track_features, "track_id", ids, "track_id", bounded))
    means = analysis_means(only_keys(track_analysis, "track_id", ids, "track_id", bounded))
    enriched = attach_audio(attach_genre(labelled, artist_genre(hits)), feats, means)
    return complete_rows(enriched).select(*keep, *TRAINING_COLUMNS)


def enrich_plays(plays: DataFrame, genres: DataFrame, feats: DataFrame) -> DataFrame:
    """Join genre and current audio fields onto plays (row count unchanged)."""
    audio = feats.select("track_id", *[F.when(F.col("has_features"), F.col(f)).alias(f)
                                       for f in PLAY_AUDIO_FIELDS])
    keyed = plays.withColumn("track_id", track_id("track_uri"))
    return (keyed.join(genres.select(F.col("query").alias(ARTIST), "genre"), ARTIST, "left")
            .join(audio, "track_id", "left")
            .select("ts", "listener_id", "master_metadata_track_name", ARTIST, "track_id", "genre",
                    *PLAY_AUDIO_FIELDS))
