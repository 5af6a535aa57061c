-- Per UTC month of play: plays, plays logged over 24 hours late, longest delay in hours.
SELECT CAST(date_trunc('month', make_timestamp(epoch_us(ts))) AS DATE) AS month,
       count(*) AS plays,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(ts) > 86400000000) AS late_plays,
       max(epoch_us(logged_at) - epoch_us(ts)) / 3600000000.0 AS max_delay_hours
FROM plays WHERE ts IS NOT NULL GROUP BY 1
