-- Words whose exact count is at least 0.1% of all word occurrences.
WITH words AS (SELECT file_name, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_files), c AS (SELECT word, COUNT(*) AS count FROM words GROUP BY word)
SELECT word, count AS est_count FROM c WHERE count >= 0.001 * (SELECT SUM(count) FROM c)
