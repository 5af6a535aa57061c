-- History artist names and track ids that the lookup tables do not cover.
WITH named AS (SELECT * FROM plays WHERE master_metadata_track_name IS NOT NULL),
ids AS (SELECT DISTINCT regexp_extract(track_uri, '[^:]*$') AS lookup_key FROM named WHERE track_uri IS NOT NULL)
SELECT DISTINCT 'artist' AS kind, master_metadata_album_artist_name AS lookup_key
FROM named
WHERE master_metadata_album_artist_name IS NOT NULL
  AND master_metadata_album_artist_name NOT IN (SELECT query FROM artist_hits)
UNION ALL
SELECT 'track' AS kind, lookup_key
FROM ids
WHERE lookup_key NOT IN (SELECT track_id FROM track_features)
   OR lookup_key NOT IN (SELECT track_id FROM track_analysis)
