-- Every named play with artist genre and current audio fields.
WITH latest_search AS (
    SELECT query, max(fetched_at) AS fetched_at FROM artist_hits GROUP BY query
), first_rank AS (
    SELECT h.query, min(h.search_rank) AS search_rank
    FROM artist_hits h JOIN latest_search l ON h.query = l.query AND h.fetched_at = l.fetched_at
    GROUP BY h.query
), artist_genre AS (
    SELECT DISTINCT h.query, h.genres[1] AS genre
    FROM artist_hits h
    JOIN latest_search l ON h.query = l.query AND h.fetched_at = l.fetched_at
    JOIN first_rank r ON h.query = r.query AND h.search_rank = r.search_rank
),
latest_fetch AS (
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
SELECT p.ts, p.listener_id, p.master_metadata_track_name, p.master_metadata_album_artist_name,
       regexp_extract(p.track_uri, '[^:]*$') AS track_id, g.genre,
       CASE WHEN f.has_features THEN f.danceability END AS danceability,
       CASE WHEN f.has_features THEN f.energy END AS energy,
       CASE WHEN f.has_features THEN f.valence END AS valence,
       CASE WHEN f.has_features THEN f.acousticness END AS acousticness,
       CASE WHEN f.has_features THEN f.tempo END AS tempo
FROM plays p
LEFT JOIN artist_genre g ON g.query = p.master_metadata_album_artist_name
LEFT JOIN current_features f ON f.track_id = regexp_extract(p.track_uri, '[^:]*$')
WHERE p.master_metadata_track_name IS NOT NULL
