-- Per year, the ten artists with the most summed plays among that year's labelled tracks.
WITH named AS (
    SELECT CAST(year(make_timestamp(epoch_us(ts))) AS INTEGER) AS year, ts,
           master_metadata_track_name, master_metadata_album_artist_name, track_uri,
           master_metadata_track_name || ' - ' || master_metadata_album_artist_name AS track_artist
    FROM plays
    WHERE master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL
      AND ts IS NOT NULL
), counts AS (
    SELECT year, track_artist, count(*) AS track_listen_count FROM named GROUP BY year, track_artist
), firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY year, track_artist
                                     ORDER BY ts ASC NULLS LAST, track_uri ASC NULLS LAST,
                                              master_metadata_track_name, master_metadata_album_artist_name) AS rn
        FROM named) WHERE rn = 1
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY year ORDER BY track_listen_count DESC, track_artist) AS top_rank,
           row_number() OVER (PARTITION BY year ORDER BY track_listen_count, track_artist) AS bottom_rank
    FROM counts
), labelled AS (
    SELECT r.year, f.master_metadata_track_name, f.master_metadata_album_artist_name, f.track_uri,
           r.track_artist, r.track_listen_count
    FROM ranked r JOIN firsts f USING (year, track_artist)
    WHERE r.top_rank <= 10 OR r.bottom_rank <= 10
)
, totals AS (
    SELECT year, master_metadata_album_artist_name AS artist, CAST(sum(track_listen_count) AS BIGINT) AS total_listen_count
    FROM labelled WHERE master_metadata_album_artist_name IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM (
    SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY total_listen_count DESC, artist) AS INTEGER) AS rank,
           artist, total_listen_count
    FROM totals) WHERE rank <= 10
