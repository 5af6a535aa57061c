-- First genre of the first hit of each artist name's latest search.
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
SELECT query, genre FROM artist_genre
