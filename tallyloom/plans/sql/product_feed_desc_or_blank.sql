-- Product records left-joined to the last code record per code, '' on a miss.
WITH r AS (SELECT file_path, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS record FROM feed_lines WHERE starts_with(regexp_extract(file_path, '([^/]*)$', 1), 'relation_')),
t AS (SELECT file_path, line_no, contains(regexp_extract(file_path, '([^/]*)$', 1), 'relation_a') AS is_a,
             regexp_extract_all(record, '[^|]+') AS p FROM r),
prod AS (SELECT p[1] AS product_id, p[2] AS product_price, p[3] AS product_code FROM t WHERE is_a AND len(p) >= 3),
codes AS (SELECT file_path, line_no, p[1] AS product_code, p[2] AS product_desc FROM t WHERE NOT is_a AND len(p) >= 2),
lastc AS (SELECT product_code, arg_max(product_desc, (file_path, line_no)) AS product_desc FROM codes GROUP BY 1)
SELECT product_id, product_price, coalesce(lastc.product_desc, '') AS product_desc
FROM prod LEFT JOIN lastc ON prod.product_code = lastc.product_code
