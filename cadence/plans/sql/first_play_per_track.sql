-- The earliest play of each track key: ts, then track_uri (nulls last), then title.
WITH named AS (
    SELECT ts, master_metadata_track_name, master_metadata_album_artist_name, track_uri,
           master_metadata_track_name || ' - ' || master_metadata_album_artist_name AS track_artist
    FROM plays
    WHERE master_metadata_track_name IS NOT NULL
      AND master_metadata_album_artist_name IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY track_artist
                                 ORDER BY ts ASC NULLS LAST, track_uri ASC NULLS LAST,
                                          master_metadata_track_name, master_metadata_album_artist_name) AS rn
    FROM named
)
SELECT track_artist, ts, master_metadata_track_name, master_metadata_album_artist_name, track_uri
FROM ranked WHERE rn = 1
