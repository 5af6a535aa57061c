-- Per listener and UTC year: plays, distinct tracks and artists, total ms played.
SELECT listener_id, CAST(year(make_timestamp(epoch_us(ts))) AS INTEGER) AS year, count(*) AS plays, count(DISTINCT master_metadata_track_name || ' - ' || master_metadata_album_artist_name) AS tracks,
       count(DISTINCT master_metadata_album_artist_name) AS artists, CAST(sum(ms_played) AS BIGINT) AS ms_played
FROM plays
WHERE master_metadata_track_name IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
