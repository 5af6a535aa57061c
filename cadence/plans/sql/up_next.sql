WITH keyed AS (
    SELECT DISTINCT listener_id, ts,
        master_metadata_track_name || ' - ' || master_metadata_album_artist_name AS track_artist
    FROM plays
    WHERE ts IS NOT NULL AND master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL
), followed AS (
    SELECT track_artist, ts,
        lead(track_artist) OVER in_order AS next_track, lead(ts) OVER in_order AS next_ts
    FROM keyed
    WINDOW in_order AS (PARTITION BY listener_id ORDER BY ts, track_artist)
), counted AS (
    SELECT track_artist, next_track, count(*) AS times
    FROM followed
    WHERE next_track <> track_artist AND next_ts - ts <= INTERVAL 30 MINUTE
    GROUP BY track_artist, next_track
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY track_artist ORDER BY times DESC, next_track)::INT AS rank,
        times / sum(times) OVER (PARTITION BY track_artist) AS share
    FROM counted
)
SELECT track_artist, rank, next_track, times, share
FROM ranked
WHERE rank <= 10
