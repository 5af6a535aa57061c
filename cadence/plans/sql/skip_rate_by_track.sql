-- Per track key: plays, plays with a known skip flag, skipped plays and their share.
SELECT master_metadata_track_name || ' - ' || master_metadata_album_artist_name AS track_artist,
       count(*) AS plays,
       count(skipped) AS known_skip_flag,
       count(*) FILTER (WHERE skipped) AS skipped,
       CASE WHEN count(skipped) > 0 THEN (count(*) FILTER (WHERE skipped))::DOUBLE / count(skipped) END AS skip_rate
FROM plays
WHERE master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL
GROUP BY 1
