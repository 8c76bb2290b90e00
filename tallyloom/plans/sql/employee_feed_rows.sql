-- Accepted employee feed rows: 4+ pipe pieces, trimmed, integer salary.
WITH r AS (SELECT file_path, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS record FROM feed_lines WHERE regexp_extract(file_path, '([^/]*)$', 1) = 'employees.txt'), p AS (SELECT *, regexp_extract_all(record, '[^|]+') AS t FROM r)
SELECT file_path, line_no, regexp_replace(t[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS emp_id, regexp_replace(t[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dept_id, CASE WHEN regexp_full_match(regexp_replace(t[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(t[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS salary,
       regexp_replace(t[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS emp_info
FROM p WHERE len(t) >= 4 AND CASE WHEN regexp_full_match(regexp_replace(t[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(t[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END IS NOT NULL
