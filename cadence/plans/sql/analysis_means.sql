-- Five plain means per track id from its audio analysis.
WITH means AS (
    SELECT DISTINCT track_id,
           list_avg(list_transform(bars, lambda b: b.duration)) AS mean_bar_duration,
           list_avg(flatten(list_filter(list_transform(segments, lambda s: s.pitches), lambda p: p IS NOT NULL))) AS mean_pitches,
           list_avg(list_transform(segments, lambda s: s.loudness_max)) AS mean_max_loudness,
           list_avg(flatten(list_filter(list_transform(segments, lambda s: s.timbre), lambda p: p IS NOT NULL))) AS mean_timbre,
           list_avg(list_transform(tatums, lambda t: t.duration)) AS mean_tatums
    FROM track_analysis
)
SELECT track_id, mean_bar_duration, mean_pitches, mean_max_loudness, mean_timbre, mean_tatums FROM means
