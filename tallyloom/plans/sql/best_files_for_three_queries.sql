-- The ten files that match each of three queries best.
WITH words AS (SELECT file_name, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_files),
c AS (SELECT word, file_name, COUNT(*) AS occurrences FROM words GROUP BY ALL),
w AS (SELECT word, file_name, occurrences * ln((SELECT COUNT(*) FROM text_files) / COUNT(*) OVER (PARTITION BY word)) AS weight FROM c),
q(query_no, word) AS (VALUES (0, 'renvel'), (0, 'chelrika'), (1, '東京'), (1, 'naïve'), (2, 'that'), (2, 'was'), (2, 'the')),
s AS (SELECT query_no, file_name, round(SUM(weight), 6) AS score FROM w JOIN q USING (word) GROUP BY ALL)
SELECT query_no, CAST(row_number() OVER (PARTITION BY query_no ORDER BY score DESC, file_name) AS INTEGER) AS rank, file_name, score
FROM s QUALIFY rank <= 10
