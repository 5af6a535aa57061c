-- 200 seeded draws of a pattern and an offset, with the number of tracks whose name matches the pattern.
WITH draws AS (
    SELECT id AS draw_id,
           substr('abcdefghijklmnopqrstuvwxyz', CAST(('0x' || substr(md5('42:letter:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 26 AS INTEGER) + 1, 1) AS letter,
           CAST(('0x' || substr(md5('42:shape:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 3 AS INTEGER) AS shape,
           CAST(('0x' || substr(md5('42:offset:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 21 AS INTEGER) AS "offset"
    FROM range(200) t(id)
), patterned AS (
    SELECT draw_id, "offset",
           CASE shape WHEN 0 THEN '%' || letter WHEN 1 THEN letter || '%' ELSE '%' || letter || '%' END AS pattern
    FROM draws
), tracks AS (SELECT DISTINCT uri, name FROM catalog_items WHERE item_type = 'track')
SELECT draw_id, pattern, 'track' AS item_type, "offset", count(uri) AS matches
FROM patterned LEFT JOIN tracks ON lower(name) LIKE pattern
GROUP BY draw_id, pattern, "offset"
