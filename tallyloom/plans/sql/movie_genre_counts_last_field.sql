-- Genre counts from the last '::' field of movie records with 3+ fields.
WITH r AS (SELECT file_path, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS record FROM feed_lines WHERE regexp_extract(file_path, '([^/]*)$', 1) = 'movies.dat'), p AS (SELECT CASE WHEN record = '' THEN [''] ELSE string_split(record, '::')[1:coalesce(list_max(list_transform(generate_series(1, len(string_split(record, '::'))), lambda i: CASE WHEN string_split(record, '::')[i] <> '' THEN i ELSE 0 END)), 0)] END AS f FROM r)
SELECT genre, COUNT(*) AS count FROM (SELECT unnest(list_filter(string_split(f[len(f)], '|'), lambda p: p <> '')) AS genre FROM p WHERE len(f) >= 3)
GROUP BY genre
