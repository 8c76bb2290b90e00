-- Accepted trip feed rows: 4+ comma pieces, trimmed, integer counts, month-first lenient date.
WITH r AS (SELECT file_path, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS record FROM feed_lines WHERE regexp_extract(file_path, '([^/]*)$', 1) = 'trips.csv'), p AS (SELECT *, regexp_extract_all(record, '[^,]+') AS t FROM r),
q AS (SELECT file_path, line_no, regexp_replace(t[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS base_number, regexp_replace(t[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dt,
             CASE WHEN regexp_full_match(regexp_replace(t[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(t[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS active_vehicles, CASE WHEN regexp_full_match(regexp_replace(t[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(t[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS trips FROM p WHERE len(t) >= 4)
SELECT file_path, line_no, base_number, CAST(CASE WHEN regexp_full_match(dt, '([0-9]+)/([0-9]+)/([0-9]+)') AND TRY_CAST(regexp_extract(dt, '([0-9]+)/([0-9]+)/([0-9]+)', 3) AS BIGINT) BETWEEN 1 AND 9999 AND TRY_CAST(regexp_extract(dt, '([0-9]+)/([0-9]+)/([0-9]+)', 1) AS BIGINT) BETWEEN 0 AND 108000 AND TRY_CAST(regexp_extract(dt, '([0-9]+)/([0-9]+)/([0-9]+)', 2) AS BIGINT) BETWEEN 0 AND 3000000 THEN make_date(CAST(TRY_CAST(regexp_extract(dt, '([0-9]+)/([0-9]+)/([0-9]+)', 3) AS BIGINT) AS INTEGER), 1, 1) + to_months(CAST(TRY_CAST(regexp_extract(dt, '([0-9]+)/([0-9]+)/([0-9]+)', 1) AS BIGINT) - 1 AS INTEGER)) + to_days(CAST(TRY_CAST(regexp_extract(dt, '([0-9]+)/([0-9]+)/([0-9]+)', 2) AS BIGINT) - 1 AS INTEGER)) END AS DATE) AS trip_date, active_vehicles, trips
FROM q WHERE active_vehicles IS NOT NULL AND trips IS NOT NULL
