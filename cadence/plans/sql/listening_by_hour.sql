-- Per UTC hour of day: named plays, distinct listeners, total ms played.
SELECT CAST(hour(make_timestamp(epoch_us(ts))) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT listener_id) AS listeners, CAST(sum(ms_played) AS BIGINT) AS ms_played
FROM plays
WHERE master_metadata_track_name IS NOT NULL AND ts IS NOT NULL
GROUP BY 1
