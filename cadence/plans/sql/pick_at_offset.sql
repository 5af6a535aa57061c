-- For 200 seeded draws, the track at the drawn zero-based offset among uri-ordered matches.
WITH draws AS (
    SELECT id AS draw_id,
           substr('abcdefghijklmnopqrstuvwxyz', CAST(('0x' || substr(md5('42:letter:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 26 AS INTEGER) + 1, 1) AS letter,
           CAST(('0x' || substr(md5('42:shape:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 3 AS INTEGER) AS shape,
           'track' AS item_type,
           CAST(('0x' || substr(md5('42:offset:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 21 AS INTEGER) AS "offset"
    FROM range(200) t(id)
), patterned AS (
    SELECT draw_id, item_type, "offset",
           CASE shape WHEN 0 THEN '%' || letter WHEN 1 THEN letter || '%' ELSE '%' || letter || '%' END AS pattern
    FROM draws
), items AS (SELECT DISTINCT uri, item_type, name FROM catalog_items),
matches AS (
    SELECT d.draw_id, d.pattern, d."offset", i.uri, i.name,
           row_number() OVER (PARTITION BY d.draw_id ORDER BY i.uri) - 1 AS pos
    FROM patterned d JOIN items i ON i.item_type = d.item_type AND lower(i.name) LIKE d.pattern
)
SELECT draw_id, pattern, "offset", uri, name FROM matches WHERE pos = "offset"
