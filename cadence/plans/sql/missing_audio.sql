-- Labelled tracks lacking usable audio features or any analysis.
WITH named AS (
    SELECT ts, master_metadata_track_name, master_metadata_album_artist_name, track_uri,
           master_metadata_track_name || ' - ' || master_metadata_album_artist_name AS track_artist
    FROM plays
    WHERE master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL
), counts AS (
    SELECT track_artist, count(*) AS track_listen_count FROM named GROUP BY track_artist
), firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY track_artist
                                     ORDER BY ts ASC NULLS LAST, track_uri ASC NULLS LAST,
                                              master_metadata_track_name, master_metadata_album_artist_name) AS rn
        FROM named) WHERE rn = 1
), top_keys AS (
    SELECT track_artist FROM counts ORDER BY track_listen_count DESC, track_artist LIMIT 250
), bottom_keys AS (
    SELECT track_artist FROM counts ORDER BY track_listen_count, track_artist LIMIT 250
), labelled AS (
    SELECT f.master_metadata_track_name, f.master_metadata_album_artist_name, f.track_uri,
           c.track_artist, c.track_listen_count,
           CAST(CASE WHEN c.track_artist IN (SELECT track_artist FROM top_keys) THEN 1 ELSE 0 END AS INTEGER) AS popularity
    FROM counts c JOIN firsts f USING (track_artist)
    WHERE c.track_artist IN (SELECT track_artist FROM top_keys)
       OR c.track_artist IN (SELECT track_artist FROM bottom_keys)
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
, ids AS (
    SELECT track_artist, regexp_extract(track_uri, '[^:]*$') AS track_id FROM labelled
    WHERE track_uri IS NOT NULL
    UNION ALL
    SELECT track_artist, NULL FROM labelled WHERE track_uri IS NULL
), flagged AS (
    SELECT i.track_artist, i.track_id,
           NOT coalesce((SELECT bool_or(f.has_features) FROM current_features f WHERE f.track_id = i.track_id), false) AS no_features,
           NOT EXISTS (SELECT 1 FROM track_analysis a WHERE a.track_id = i.track_id) AS no_analysis
    FROM ids i
)
SELECT * FROM flagged WHERE no_features OR no_analysis
