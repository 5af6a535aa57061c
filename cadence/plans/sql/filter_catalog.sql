-- Distinct catalogue tracks whose lower-cased genre is synthwave.
SELECT DISTINCT uri, item_type, name, genre, release_year
FROM catalog_items
WHERE item_type IN ('track') AND lower(genre) = 'synthwave'
