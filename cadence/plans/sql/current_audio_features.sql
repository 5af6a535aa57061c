-- The latest audio-feature fetch per track id, one column per field.
WITH latest_fetch AS (
    SELECT track_id, max(fetched_at) AS fetched_at FROM track_features GROUP BY track_id
), current_features AS (
    SELECT DISTINCT t.track_id, t.fetched_at, t.audio_features IS NOT NULL AS has_features,
           t.audio_features.danceability AS danceability,
           t.audio_features.energy AS energy,
           t.audio_features.key AS key,
           t.audio_features.loudness AS loudness,
           t.audio_features.mode AS mode,
           t.audio_features.speechiness AS speechiness,
           t.audio_features.acousticness AS acousticness,
           t.audio_features.instrumentalness AS instrumentalness,
           t.audio_features.liveness AS liveness,
           t.audio_features.valence AS valence,
           t.audio_features.tempo AS tempo,
           t.audio_features.duration_ms AS duration_ms,
           t.audio_features.time_signature AS time_signature
    FROM track_features t JOIN latest_fetch l ON t.track_id = l.track_id AND t.fetched_at = l.fetched_at
)
SELECT track_id, fetched_at, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, duration_ms, time_signature FROM current_features
