-- Plays per track key (title ' - ' artist), named plays only, null keys excluded.
SELECT master_metadata_track_name || ' - ' || master_metadata_album_artist_name AS track_artist,
       count(*) AS track_listen_count
FROM plays
WHERE master_metadata_track_name IS NOT NULL
  AND master_metadata_album_artist_name IS NOT NULL
GROUP BY 1
