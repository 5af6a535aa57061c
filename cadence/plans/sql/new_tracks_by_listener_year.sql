-- Per listener and UTC year, the track keys first played that year.
WITH firsts AS (
    SELECT listener_id, master_metadata_track_name || ' - ' || master_metadata_album_artist_name AS track_artist, min(ts) AS first_ts FROM plays
    WHERE master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL AND ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT listener_id, CAST(year(make_timestamp(epoch_us(first_ts))) AS INTEGER) AS year, count(*) AS new_tracks
FROM firsts GROUP BY 1, 2
