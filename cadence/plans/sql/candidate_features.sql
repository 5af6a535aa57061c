-- Catalogue tracks with display fields and the twelve model features, all present.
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
),
means AS (
    SELECT DISTINCT track_id,
           list_avg(list_transform(bars, lambda b: b.duration)) AS mean_bar_duration,
           list_avg(flatten(list_filter(list_transform(segments, lambda s: s.pitches), lambda p: p IS NOT NULL))) AS mean_pitches,
           list_avg(list_transform(segments, lambda s: s.loudness_max)) AS mean_max_loudness,
           list_avg(flatten(list_filter(list_transform(segments, lambda s: s.timbre), lambda p: p IS NOT NULL))) AS mean_timbre,
           list_avg(list_transform(tatums, lambda t: t.duration)) AS mean_tatums
    FROM track_analysis
)
, tracks AS (
    SELECT DISTINCT name AS track, artists[1].name AS artist, regexp_extract(uri, '[^:]*$') AS uri, genre
    FROM catalog_items WHERE item_type = 'track'
), candidates AS (
    SELECT t.track, t.artist, t.uri, t.genre, f.danceability, f.energy, f.speechiness, f.acousticness,
           f.instrumentalness, f.liveness, f.valence, m.mean_bar_duration, m.mean_pitches,
           m.mean_max_loudness, m.mean_timbre, m.mean_tatums
    FROM tracks t
    JOIN current_features f ON f.track_id = t.uri AND f.has_features
    JOIN means m ON m.track_id = t.uri
    WHERE t.artist IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND speechiness IS NOT NULL AND acousticness IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND valence IS NOT NULL AND mean_bar_duration IS NOT NULL AND mean_pitches IS NOT NULL AND mean_max_loudness IS NOT NULL AND mean_timbre IS NOT NULL AND mean_tatums IS NOT NULL
)
SELECT * FROM candidates
