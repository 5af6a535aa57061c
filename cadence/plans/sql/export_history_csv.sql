-- The clean history as written to and read back from delimited text.
SELECT ts, listener_id, master_metadata_track_name, master_metadata_album_artist_name, track_uri
FROM plays
WHERE master_metadata_track_name IS NOT NULL
