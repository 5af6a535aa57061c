-- Track keys formed by at least two distinct title and artist pairs.
SELECT master_metadata_track_name || ' - ' || master_metadata_album_artist_name AS track_artist, count(DISTINCT (master_metadata_track_name, master_metadata_album_artist_name)) AS pairs,
       count(*) AS plays
FROM plays
WHERE master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT (master_metadata_track_name, master_metadata_album_artist_name)) >= 2
