-- For every genre, the items at the offsets of 200 seeded draws among its matches in uri order.
WITH draws AS (
    SELECT substr('abcdefghijklmnopqrstuvwxyz', CAST(('0x' || substr(md5('42:letter:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 26 AS INTEGER) + 1, 1) AS letter,
           CAST(('0x' || substr(md5('42:shape:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 3 AS INTEGER) AS shape,
           ['track', 'album', 'artist'][CAST(('0x' || substr(md5('42:type:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 3 AS INTEGER) + 1] AS item_type,
           CAST(('0x' || substr(md5('42:offset:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 21 AS INTEGER) AS "offset"
    FROM range(200) t(id)
), patterned AS (
    SELECT DISTINCT item_type, "offset",
           CASE shape WHEN 0 THEN '%' || letter WHEN 1 THEN letter || '%' ELSE '%' || letter || '%' END AS pattern
    FROM draws
), items AS (
    SELECT DISTINCT lower(genre) AS genre, uri, item_type, name FROM catalog_items WHERE genre IS NOT NULL
), matches AS (
    SELECT i.*, p."offset",
           row_number() OVER (PARTITION BY i.genre, p.item_type, p.pattern, p."offset" ORDER BY i.uri) - 1 AS pos
    FROM patterned p JOIN items i ON i.item_type = p.item_type AND lower(i.name) LIKE p.pattern
)
SELECT DISTINCT genre, uri, item_type, name FROM matches WHERE pos = "offset"
