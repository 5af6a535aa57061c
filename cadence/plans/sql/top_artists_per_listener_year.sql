-- Each listener's five most-played artists per UTC year.
WITH counts AS (
    SELECT listener_id, CAST(year(make_timestamp(epoch_us(ts))) AS INTEGER) AS year, master_metadata_album_artist_name AS artist, count(*) AS plays FROM plays
    WHERE master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL AND ts IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT * FROM (
    SELECT listener_id, year, CAST(row_number() OVER (PARTITION BY listener_id, year ORDER BY plays DESC, artist) AS INTEGER) AS rank,
           artist, plays
    FROM counts) WHERE rank <= 5
