-- Named plays landed by the streaming ingest: one row per named input row, repeats kept.
SELECT ts, listener_id, master_metadata_track_name, master_metadata_album_artist_name, track_uri, source_file
FROM plays
WHERE master_metadata_track_name IS NOT NULL
