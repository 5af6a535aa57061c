-- Plays and distinct listeners per UTC year and artist genre.
WITH latest_search AS (
    SELECT query, max(fetched_at) AS fetched_at FROM artist_hits GROUP BY query
), first_rank AS (
    SELECT h.query, min(h.search_rank) AS search_rank
    FROM artist_hits h JOIN latest_search l ON h.query = l.query AND h.fetched_at = l.fetched_at
    GROUP BY h.query
), artist_genre AS (
    SELECT DISTINCT h.query, h.genres[1] AS genre
    FROM artist_hits h
    JOIN latest_search l ON h.query = l.query AND h.fetched_at = l.fetched_at
    JOIN first_rank r ON h.query = r.query AND h.search_rank = r.search_rank
)
SELECT CAST(year(make_timestamp(epoch_us(p.ts))) AS INTEGER) AS year, g.genre,
       count(*) AS plays, count(DISTINCT p.listener_id) AS listeners
FROM plays p JOIN artist_genre g ON g.query = p.master_metadata_album_artist_name
WHERE p.master_metadata_track_name IS NOT NULL AND p.ts IS NOT NULL AND g.genre IS NOT NULL
GROUP BY 1, 2
