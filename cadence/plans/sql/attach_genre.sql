-- The 250+250 labelled tracks with their artist's genre.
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
)
SELECT * FROM with_genre
