-- Per artist: plays, distinct listeners, UTC year of the first play.
SELECT master_metadata_album_artist_name AS artist, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
       CAST(year(make_timestamp(epoch_us(min(ts)))) AS INTEGER) AS first_year
FROM plays
WHERE master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL
GROUP BY 1
