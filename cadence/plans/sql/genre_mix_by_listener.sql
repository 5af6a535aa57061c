-- Plays per listener and artist genre, and each genre's share of the listener's tagged plays.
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
, tagged AS (
    SELECT p.listener_id, g.genre FROM plays p JOIN artist_genre g ON g.query = p.master_metadata_album_artist_name
    WHERE p.master_metadata_track_name IS NOT NULL AND g.genre IS NOT NULL
), counts AS (SELECT listener_id, genre, count(*) AS plays FROM tagged GROUP BY 1, 2)
SELECT listener_id, genre, plays, plays / sum(plays) OVER (PARTITION BY listener_id) AS share FROM counts
