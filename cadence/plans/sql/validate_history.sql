-- Per export file: rows, incomplete rows by kind, and rows minus distinct rows.
WITH per_file AS (
    SELECT source_file,
           count(*) AS rows,
           count(*) FILTER (WHERE master_metadata_track_name IS NULL) AS no_track_name,
           count(*) FILTER (WHERE master_metadata_track_name IS NOT NULL
                              AND master_metadata_album_artist_name IS NULL) AS no_artist,
           count(*) FILTER (WHERE master_metadata_track_name IS NOT NULL AND track_uri IS NULL) AS no_uri,
           count(*) FILTER (WHERE ts IS NULL) AS no_ts
    FROM plays GROUP BY source_file
), distinct_rows AS (
    SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM plays) GROUP BY source_file
)
SELECT p.source_file, p.rows, p.no_track_name, p.no_artist, p.no_uri, p.no_ts,
       p.rows - d.n AS repeated_rows
FROM per_file p JOIN distinct_rows d USING (source_file)
