"""Declared schemas of the input tables and the derived tables.

Reads always pass one of these schemas, so a file with a wrong or missing
column fails at read time instead of producing silent nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLAYS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("ms_played", T.LongType()),
    T.StructField("conn_country", T.StringType()),
    T.StructField("master_metadata_track_name", T.StringType()),
    T.StructField("master_metadata_album_artist_name", T.StringType()),
    T.StructField("master_metadata_album_album_name", T.StringType()),
    T.StructField("track_uri", T.StringType()),
    T.StructField("episode_name", T.StringType()),
    T.StructField("episode_show_name", T.StringType()),
    T.StructField("episode_uri", T.StringType()),
    T.StructField("reason_start", T.StringType()),
    T.StructField("reason_end", T.StringType()),
    T.StructField("shuffle", T.BooleanType()),
    T.StructField("skipped", T.BooleanType()),
    T.StructField("offline", T.BooleanType()),
    T.StructField("offline_timestamp", T.LongType()),
    T.StructField("incognito_mode", T.BooleanType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

ARTIST_REF = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("uri", T.StringType()),
])

CATALOG_ITEMS = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("artists", T.ArrayType(ARTIST_REF)),
    T.StructField("album", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("genre", T.StringType()),
    T.StructField("isrc", T.StringType()),
    T.StructField("upc", T.StringType()),
    T.StructField("is_hipster", T.BooleanType()),
    T.StructField("is_new", T.BooleanType()),
    T.StructField("markets", T.ArrayType(T.StringType())),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("duration_ms", T.IntegerType()),
])

ARTIST_HITS = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("search_rank", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("followers", T.LongType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

AUDIO_FEATURES = T.StructType([
    T.StructField("danceability", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("speechiness", T.DoubleType()),
    T.StructField("acousticness", T.DoubleType()),
    T.StructField("instrumentalness", T.DoubleType()),
    T.StructField("liveness", T.DoubleType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("time_signature", T.IntegerType()),
])

TRACK_FEATURES = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("audio_features", AUDIO_FEATURES),
])

INTERVAL = T.StructType([
    T.StructField("start", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
])

SEGMENT = T.StructType([
    T.StructField("start", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("loudness_start", T.DoubleType()),
    T.StructField("loudness_max", T.DoubleType()),
    T.StructField("loudness_max_time", T.DoubleType()),
    T.StructField("pitches", T.ArrayType(T.DoubleType())),
    T.StructField("timbre", T.ArrayType(T.DoubleType())),
])

TRACK_ANALYSIS = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("bars", T.ArrayType(INTERVAL)),
    T.StructField("tatums", T.ArrayType(INTERVAL)),
    T.StructField("segments", T.ArrayType(SEGMENT)),
])

# Fields of a play that the service's own export files name differently.
EXPORT_FIELD_NAMES = {"spotify_track_uri": "track_uri"}

TABLES = {
    "plays": PLAYS,
    "catalog_items": CATALOG_ITEMS,
    "artist_hits": ARTIST_HITS,
    "track_features": TRACK_FEATURES,
    "track_analysis": TRACK_ANALYSIS,
}

# Audio-feature fields in the order the lookup response lists them.
AUDIO_FEATURE_FIELDS = [f.name for f in AUDIO_FEATURES.fields]

# Means derived from the audio analysis, in output order.
ANALYSIS_MEANS = ["mean_bar_duration", "mean_pitches", "mean_max_loudness",
                  "mean_timbre", "mean_tatums"]

# The twelve model inputs, in the order the model assembles them.
MODEL_FEATURES = ["danceability", "energy", "speechiness", "acousticness",
                  "instrumentalness", "liveness", "valence", "mean_bar_duration",
                  "mean_pitches", "mean_max_loudness", "mean_timbre", "mean_tatums"]

# The thirteen profile features shown in the feature chart: the model inputs
# with time_signature after valence.
PROFILE_FEATURES = ["danceability", "energy", "speechiness", "acousticness",
                    "instrumentalness", "liveness", "valence", "time_signature",
                    "mean_bar_duration", "mean_pitches", "mean_max_loudness",
                    "mean_timbre", "mean_tatums"]

# Columns of the labelled-tracks table.
LABELLED_COLUMNS = ["master_metadata_track_name", "master_metadata_album_artist_name",
                    "track_uri", "track_artist", "track_listen_count", "popularity"]

# Columns of the training table, in order.
TRAINING_COLUMNS = (LABELLED_COLUMNS + ["genre", "track_id"] +
                    [f for f in AUDIO_FEATURE_FIELDS] + ANALYSIS_MEANS)

TRAINING = T.StructType([
    T.StructField("master_metadata_track_name", T.StringType()),
    T.StructField("master_metadata_album_artist_name", T.StringType()),
    T.StructField("track_uri", T.StringType()),
    T.StructField("track_artist", T.StringType()),
    T.StructField("track_listen_count", T.LongType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("genre", T.StringType()),
    T.StructField("track_id", T.StringType()),
    *AUDIO_FEATURES.fields,
    *[T.StructField(m, T.DoubleType()) for m in ANALYSIS_MEANS],
])
