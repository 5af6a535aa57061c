-- Every named play with the whole-history play count of its track key.
WITH named AS (
    SELECT ts, listener_id, master_metadata_track_name, master_metadata_album_artist_name, track_uri,
           master_metadata_track_name || ' - ' || master_metadata_album_artist_name AS track_artist
    FROM plays
    WHERE master_metadata_track_name IS NOT NULL
)
SELECT ts, listener_id, master_metadata_track_name, master_metadata_album_artist_name, track_uri,
       track_artist,
       CASE WHEN track_artist IS NOT NULL THEN count(*) OVER (PARTITION BY track_artist) END AS track_listen_count
FROM named
