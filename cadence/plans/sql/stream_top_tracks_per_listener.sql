-- Each listener's ten most-played track keys from the running counts.
WITH counts AS (
    SELECT listener_id, master_metadata_track_name || ' - ' || master_metadata_album_artist_name AS track_artist, count(*) AS plays FROM plays
    WHERE master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT * FROM (
    SELECT listener_id, CAST(row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, track_artist) AS INTEGER) AS rank,
           track_artist, plays
    FROM counts) WHERE rank <= 10
