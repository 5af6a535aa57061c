-- The 250 most-played track keys labelled 1 and the 250 least-played labelled 0 (top wins),
-- with title, artist and URI of each key's first play.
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
)
SELECT f.master_metadata_track_name, f.master_metadata_album_artist_name, f.track_uri,
       c.track_artist, c.track_listen_count,
       CAST(CASE WHEN c.track_artist IN (SELECT track_artist FROM top_keys) THEN 1 ELSE 0 END AS INTEGER) AS popularity
FROM counts c JOIN firsts f USING (track_artist)
WHERE c.track_artist IN (SELECT track_artist FROM top_keys)
   OR c.track_artist IN (SELECT track_artist FROM bottom_keys)
