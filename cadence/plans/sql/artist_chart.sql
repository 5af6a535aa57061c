-- The ten artists of the training table with the most summed plays.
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
latest_search AS (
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
with_genre AS (
    SELECT l.*, g.genre
    FROM labelled l LEFT JOIN artist_genre g ON g.query = l.master_metadata_album_artist_name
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
),
means AS (
    SELECT DISTINCT track_id,
           list_avg(list_transform(bars, lambda b: b.duration)) AS mean_bar_duration,
           list_avg(flatten(list_filter(list_transform(segments, lambda s: s.pitches), lambda p: p IS NOT NULL))) AS mean_pitches,
           list_avg(list_transform(segments, lambda s: s.loudness_max)) AS mean_max_loudness,
           list_avg(flatten(list_filter(list_transform(segments, lambda s: s.timbre), lambda p: p IS NOT NULL))) AS mean_timbre,
           list_avg(list_transform(tatums, lambda t: t.duration)) AS mean_tatums
    FROM track_analysis
),
audio AS (
    SELECT f.track_id, f.danceability, f.energy, f.key, f.loudness, f.mode, f.speechiness, f.acousticness, f.instrumentalness, f.liveness, f.valence, f.tempo, f.duration_ms, f.time_signature, m.mean_bar_duration, m.mean_pitches, m.mean_max_loudness, m.mean_timbre, m.mean_tatums
    FROM current_features f JOIN means m ON f.track_id = m.track_id
    WHERE f.has_features
), attached AS (
    SELECT w.*, regexp_extract(w.track_uri, '[^:]*$') AS track_id,
           a.danceability, a.energy, a.key, a.loudness, a.mode, a.speechiness, a.acousticness, a.instrumentalness, a.liveness, a.valence, a.tempo, a.duration_ms, a.time_signature, a.mean_bar_duration, a.mean_pitches, a.mean_max_loudness, a.mean_timbre, a.mean_tatums
    FROM with_genre w LEFT JOIN audio a ON a.track_id = regexp_extract(w.track_uri, '[^:]*$')
),
training AS (
    SELECT * FROM attached
    WHERE master_metadata_track_name IS NOT NULL
      AND master_metadata_album_artist_name IS NOT NULL
      AND track_uri IS NOT NULL
      AND track_artist IS NOT NULL
      AND track_listen_count IS NOT NULL
      AND popularity IS NOT NULL
      AND genre IS NOT NULL
      AND track_id IS NOT NULL
      AND danceability IS NOT NULL
      AND energy IS NOT NULL
      AND key IS NOT NULL
      AND loudness IS NOT NULL
      AND mode IS NOT NULL
      AND speechiness IS NOT NULL
      AND acousticness IS NOT NULL
      AND instrumentalness IS NOT NULL
      AND liveness IS NOT NULL
      AND valence IS NOT NULL
      AND tempo IS NOT NULL
      AND duration_ms IS NOT NULL
      AND time_signature IS NOT NULL
      AND mean_bar_duration IS NOT NULL
      AND mean_pitches IS NOT NULL
      AND mean_max_loudness IS NOT NULL
      AND mean_timbre IS NOT NULL
      AND mean_tatums IS NOT NULL
)
, totals AS (
    SELECT master_metadata_album_artist_name AS artist, CAST(sum(track_listen_count) AS BIGINT) AS total_listen_count
    FROM training GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_listen_count DESC, artist) AS INTEGER) AS rank, artist, total_listen_count
FROM totals ORDER BY total_listen_count DESC, artist LIMIT 10
