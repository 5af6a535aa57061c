-- The ten least-played track keys, ties broken by key.
WITH counts AS (
    SELECT master_metadata_track_name || ' - ' || master_metadata_album_artist_name AS track_artist,
           count(*) AS track_listen_count
    FROM plays
    WHERE master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY track_listen_count, track_artist) AS INTEGER) AS rank,
       track_artist, track_listen_count
FROM counts
ORDER BY track_listen_count, track_artist
LIMIT 10
