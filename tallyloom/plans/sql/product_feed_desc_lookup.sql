-- relation_a.txt products looked up in relation_b.txt codes, last record wins, null on a miss.
WITH pr AS (SELECT file_path, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS record FROM feed_lines WHERE regexp_extract(file_path, '([^/]*)$', 1) = 'relation_a.txt'), lk AS (SELECT file_path, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS record FROM feed_lines WHERE regexp_extract(file_path, '([^/]*)$', 1) = 'relation_b.txt'),
prod AS (SELECT p[1] AS product_id, p[2] AS product_price, p[3] AS product_code
         FROM (SELECT regexp_extract_all(record, '[^|]+') AS p FROM pr) WHERE len(p) >= 3),
codes AS (SELECT file_path, line_no, p[1] AS product_code, p[2] AS product_desc
          FROM (SELECT file_path, line_no, regexp_extract_all(record, '[^|]+') AS p FROM lk) WHERE len(p) >= 2),
lastc AS (SELECT product_code, arg_max(product_desc, (file_path, line_no)) AS product_desc FROM codes GROUP BY 1)
SELECT product_id, product_price, lastc.product_desc
FROM prod LEFT JOIN lastc ON prod.product_code = lastc.product_code
