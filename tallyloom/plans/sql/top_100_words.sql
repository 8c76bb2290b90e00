-- The 100 most frequent words, ties to the bytewise smaller word.
WITH words AS (SELECT file_name, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM text_files), c AS (SELECT word, COUNT(*) AS count FROM words GROUP BY word)
SELECT word, count, CAST(rk AS INTEGER) AS rank FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rk FROM c) WHERE rk <= 100
