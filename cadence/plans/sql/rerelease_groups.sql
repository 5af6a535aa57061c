-- Track keys played under at least two distinct track ids.
SELECT master_metadata_track_name || ' - ' || master_metadata_album_artist_name AS track_artist, count(DISTINCT regexp_extract(track_uri, '[^:]*$')) AS ids, count(*) AS plays
FROM plays
WHERE master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT regexp_extract(track_uri, '[^:]*$')) >= 2
