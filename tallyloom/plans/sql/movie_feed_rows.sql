-- Accepted movie feed rows: 3+ '::' fields and a 64-bit id; title is the inner fields.
WITH r AS (SELECT file_path, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS record FROM feed_lines WHERE regexp_extract(file_path, '([^/]*)$', 1) = 'movies.dat'), p AS (SELECT *, CASE WHEN record = '' THEN [''] ELSE string_split(record, '::')[1:coalesce(list_max(list_transform(generate_series(1, len(string_split(record, '::'))), lambda i: CASE WHEN string_split(record, '::')[i] <> '' THEN i ELSE 0 END)), 0)] END AS f FROM r)
SELECT file_path, line_no, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id, array_to_string(f[2:len(f) - 1], '::') AS title,
       list_filter(string_split(f[len(f)], '|'), lambda p: p <> '') AS genres
FROM p WHERE len(f) >= 3 AND CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END IS NOT NULL
