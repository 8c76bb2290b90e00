-- Lines of relation_ files tagged a (products) or b (codes).
SELECT file_path, line_no,
       CASE WHEN contains(regexp_extract(file_path, '([^/]*)$', 1), 'relation_a') THEN 'a' ELSE 'b' END AS relation,
       record
FROM (SELECT file_path, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS record FROM feed_lines WHERE starts_with(regexp_extract(file_path, '([^/]*)$', 1), 'relation_'))
