-- Employee feed records earning at least 3,500,000 as (emp_id, salary).
WITH r AS (SELECT file_path, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS record FROM feed_lines WHERE regexp_extract(file_path, '([^/]*)$', 1) = 'employees.txt'), p AS (SELECT regexp_extract_all(record, '[^|]+') AS t FROM r),
q AS (SELECT regexp_replace(t[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS emp_id, CASE WHEN regexp_full_match(regexp_replace(t[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(t[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS salary FROM p WHERE len(t) >= 4)
SELECT emp_id, salary FROM q WHERE salary >= 3500000
