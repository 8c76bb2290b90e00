-- Per word: files containing it and total occurrences.
WITH words AS (SELECT file_name, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_files)
SELECT word, COUNT(DISTINCT file_name) AS files, COUNT(*) AS occurrences FROM words GROUP BY word
