-- Named plays with a timestamp, every column, plus their UTC calendar year.
SELECT *, CAST(year(make_timestamp(epoch_us(ts))) AS INTEGER) AS year
FROM plays
WHERE master_metadata_track_name IS NOT NULL AND ts IS NOT NULL
