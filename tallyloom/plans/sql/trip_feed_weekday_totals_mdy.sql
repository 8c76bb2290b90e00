-- Month-first weekday totals of trip feed records (untrimmed fields).
WITH r AS (SELECT file_path, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS record FROM feed_lines WHERE regexp_extract(file_path, '([^/]*)$', 1) = 'trips.csv'), p AS (SELECT CASE WHEN record = '' THEN [''] ELSE string_split(record, ',')[1:coalesce(list_max(list_transform(generate_series(1, len(string_split(record, ','))), lambda i: CASE WHEN string_split(record, ',')[i] <> '' THEN i ELSE 0 END)), 0)] END AS f FROM r),
q AS (SELECT f[1] AS base_number, f[2] AS dt, CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS v, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS tr FROM p WHERE len(f) >= 4)
SELECT base_number, coalesce(['SUN','MON','TUE','WED','THR','FRI','SAT'][dayofweek(CASE WHEN regexp_full_match(dt, '([0-9]+)/([0-9]+)/([0-9]+)') AND TRY_CAST(regexp_extract(dt, '([0-9]+)/([0-9]+)/([0-9]+)', 3) AS BIGINT) BETWEEN 1 AND 9999 AND TRY_CAST(regexp_extract(dt, '([0-9]+)/([0-9]+)/([0-9]+)', 1) AS BIGINT) BETWEEN 0 AND 108000 AND TRY_CAST(regexp_extract(dt, '([0-9]+)/([0-9]+)/([0-9]+)', 2) AS BIGINT) BETWEEN 0 AND 3000000 THEN make_date(CAST(TRY_CAST(regexp_extract(dt, '([0-9]+)/([0-9]+)/([0-9]+)', 3) AS BIGINT) AS INTEGER), 1, 1) + to_months(CAST(TRY_CAST(regexp_extract(dt, '([0-9]+)/([0-9]+)/([0-9]+)', 1) AS BIGINT) - 1 AS INTEGER)) + to_days(CAST(TRY_CAST(regexp_extract(dt, '([0-9]+)/([0-9]+)/([0-9]+)', 2) AS BIGINT) - 1 AS INTEGER)) END) + 1], '') AS weekday, CAST(SUM(tr) AS BIGINT) AS trips,
       CAST(SUM(v) AS BIGINT) AS active_vehicles
FROM q WHERE v IS NOT NULL AND tr IS NOT NULL GROUP BY 1, 2
