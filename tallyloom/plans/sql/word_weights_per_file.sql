-- Weight of each word in each text file that contains it.
WITH words AS (SELECT file_name, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_files),
c AS (SELECT word, file_name, COUNT(*) AS occurrences FROM words GROUP BY ALL),
f AS (SELECT *, COUNT(*) OVER (PARTITION BY word) AS files FROM c)
SELECT *, occurrences * ln((SELECT COUNT(*) FROM text_files) / files) AS weight FROM f
