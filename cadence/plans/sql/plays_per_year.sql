-- Per UTC calendar year: named plays, distinct listeners, distinct track keys.
SELECT CAST(year(make_timestamp(epoch_us(ts))) AS INTEGER) AS year,
       count(*) AS plays,
       count(DISTINCT listener_id) AS listeners,
       count(DISTINCT master_metadata_track_name || ' - ' || master_metadata_album_artist_name) AS tracks
FROM plays
WHERE master_metadata_track_name IS NOT NULL AND ts IS NOT NULL
GROUP BY 1
