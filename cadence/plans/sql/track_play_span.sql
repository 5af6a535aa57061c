-- Per track id: first and last play, plays and distinct listeners.
SELECT regexp_extract(track_uri, '[^:]*$') AS track_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS plays,
       count(DISTINCT listener_id) AS listeners
FROM plays WHERE track_uri IS NOT NULL GROUP BY 1
