-- Per listener: plays with current audio features and the mean of four fields.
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
, counted AS (
    SELECT p.listener_id, CAST(year(make_timestamp(epoch_us(ts))) AS INTEGER) AS year, f.danceability, f.energy, f.valence, f.acousticness
    FROM plays p JOIN current_features f ON f.track_id = regexp_extract(p.track_uri, '[^:]*$')
    WHERE p.master_metadata_track_name IS NOT NULL AND f.has_features
)
SELECT listener_id, count(*) AS plays, avg(danceability) AS danceability, avg(energy) AS energy, avg(valence) AS valence, avg(acousticness) AS acousticness FROM counted GROUP BY 1
