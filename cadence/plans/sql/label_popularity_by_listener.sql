-- Per listener: the 10 most-played keys labelled 1 and the 10 least-played labelled 0.
WITH named AS (
    SELECT listener_id, ts,
           master_metadata_track_name, master_metadata_album_artist_name, track_uri,
           master_metadata_track_name || ' - ' || master_metadata_album_artist_name AS track_artist
    FROM plays
    WHERE master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL
), counts AS (
    SELECT listener_id, track_artist, count(*) AS track_listen_count FROM named GROUP BY listener_id, track_artist
), firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY listener_id, track_artist
                                     ORDER BY ts ASC NULLS LAST, track_uri ASC NULLS LAST,
                                              master_metadata_track_name, master_metadata_album_artist_name) AS rn
        FROM named) WHERE rn = 1
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY listener_id ORDER BY track_listen_count DESC, track_artist) AS top_rank,
           row_number() OVER (PARTITION BY listener_id ORDER BY track_listen_count, track_artist) AS bottom_rank
    FROM counts
)
SELECT r.listener_id, f.master_metadata_track_name, f.master_metadata_album_artist_name, f.track_uri,
       r.track_artist, r.track_listen_count,
       CAST(CASE WHEN r.top_rank <= 10 THEN 1 ELSE 0 END AS INTEGER) AS popularity
FROM ranked r JOIN firsts f USING (listener_id, track_artist)
WHERE r.top_rank <= 10 OR r.bottom_rank <= 10
