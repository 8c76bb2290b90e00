-- How often each word directly follows another on a line, and its share.
WITH lines AS (SELECT regexp_extract_all(unnest(string_split(body, chr(10))), '[^ \t\n\r\f]+') AS w FROM text_files),
pairs AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM lines WHERE len(w) > 1),
c AS (SELECT p[1] AS word, p[2] AS next_word, COUNT(*) AS count FROM pairs GROUP BY ALL)
SELECT *, count / SUM(count) OVER (PARTITION BY word) AS share FROM c
