-- Single-space word counts over the documents.
WITH f AS (
  SELECT file_name, string_split(body, chr(10)) AS raw,
         CASE WHEN body = '' THEN 0
              WHEN suffix(body, chr(10)) THEN len(string_split(body, chr(10))) - 1
              ELSE len(string_split(body, chr(10))) END AS n
  FROM (SELECT doc_id AS file_name, text AS body FROM documents)
), e AS (
  SELECT file_name, raw, unnest(generate_series(1, n)) AS i FROM f WHERE n > 0
), l AS (
  SELECT file_name, CAST(i - 1 AS BIGINT) AS line_no,
         CASE WHEN i < len(raw) AND suffix(raw[i], chr(13)) THEN left(raw[i], length(raw[i]) - 1)
              ELSE raw[i] END AS line,
         CAST(SUM(strlen(raw[i]) + 1) OVER (PARTITION BY file_name ORDER BY i) - (strlen(raw[i]) + 1) AS BIGINT) AS line_offset
  FROM e
), p AS (
  SELECT line, string_split(line, ' ') AS parts FROM l
), k AS (
  SELECT CASE WHEN line = '' THEN [''] ELSE parts[1:list_max(list_transform(generate_series(1, len(parts)), lambda i: CASE WHEN parts[i] <> '' THEN i ELSE 0 END))] END AS words FROM p
)
SELECT word, COUNT(*) AS count FROM (SELECT unnest(words) AS word FROM k) GROUP BY word
