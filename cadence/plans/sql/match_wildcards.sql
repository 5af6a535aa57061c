-- Each of the 78 single-letter patterns with the distinct track uris whose lower-cased name matches it.
WITH letters AS (SELECT chr(97 + CAST(range AS INTEGER)) AS x FROM range(26)),
patterns AS (
    SELECT '%' || x AS pattern FROM letters
    UNION ALL SELECT x || '%' FROM letters
    UNION ALL SELECT '%' || x || '%' FROM letters
), items AS (SELECT DISTINCT uri, name FROM catalog_items WHERE item_type = 'track')
SELECT DISTINCT p.pattern, i.uri FROM patterns p JOIN items i ON lower(i.name) LIKE p.pattern
