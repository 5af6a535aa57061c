WITH distinct_plays AS (
    SELECT DISTINCT listener_id, ts, track_uri, master_metadata_track_name, ms_played
    FROM plays
    WHERE master_metadata_track_name IS NOT NULL AND ts IS NOT NULL
), marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY listener_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts
    FROM distinct_plays
), numbered AS (
    SELECT *, sum(starts::INT) OVER (
        PARTITION BY listener_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM marked
)
SELECT listener_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS plays, sum(ms_played)::BIGINT AS ms_played
FROM numbered
GROUP BY listener_id, session
