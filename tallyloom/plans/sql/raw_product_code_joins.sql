-- Inner, left, right and full joins of raw product lines and raw code lines, tagged by kind.
WITH r AS (SELECT regexp_extract(file_path, '[^/]*$') AS name, string_split(rtrim(regexp_replace(line, '\r$', ''), '|'), '|') AS f FROM feed_lines),
p AS (SELECT TRY_CAST(f[1] AS INTEGER) AS product_id, TRY_CAST(f[2] AS INTEGER) AS product_price, f[3] AS product_code
      FROM r WHERE name = 'relation_a.txt' AND len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
      AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL),
c AS (SELECT f[1] AS product_code, f[2] AS product_desc FROM r WHERE name = 'relation_b.txt' AND len(f) >= 2),
i AS (SELECT product_code, product_id, product_price, product_desc FROM p JOIN c USING (product_code)),
lo AS (SELECT product_code, product_id, product_price, NULL::VARCHAR AS product_desc FROM p WHERE product_code NOT IN (SELECT product_code FROM c)),
ro AS (SELECT product_code, NULL::INTEGER AS product_id, NULL::INTEGER AS product_price, product_desc FROM c WHERE product_code NOT IN (SELECT product_code FROM p))
SELECT 'inner' AS join_kind, * FROM i
UNION ALL SELECT 'left', * FROM i UNION ALL SELECT 'left', * FROM lo
UNION ALL SELECT 'right', * FROM i UNION ALL SELECT 'right', * FROM ro
UNION ALL SELECT 'full', * FROM i UNION ALL SELECT 'full', * FROM lo UNION ALL SELECT 'full', * FROM ro
