-- Per word of the documents, every (doc_id, offset) posting ordered by doc_id then offset.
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
), w AS (
  SELECT file_name, line_no, line_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS ws FROM l
), t AS (
  SELECT file_name, line_no, line_offset, ws, unnest(generate_series(1, len(ws))) AS j FROM w WHERE len(ws) > 0
), o AS (
  SELECT ws[j] AS word, file_name, CAST(file_name AS VARCHAR) AS file, line_no,
         CAST(j - 1 AS INTEGER) AS position,
         length(ws[j]) + length(regexp_replace(ws[j], '[^\x{10000}-\x{10FFFF}]', '', 'g')) + 1 AS wl,
         line_offset
  FROM t
), occ AS (
  SELECT word, file_name, file, line_no, position,
         CAST(line_offset + SUM(wl) OVER (PARTITION BY file_name, line_no ORDER BY position) - wl AS BIGINT) AS "offset"
  FROM o
)
SELECT word, list({'doc_id': file_name, 'offset': "offset"} ORDER BY file_name, "offset") AS postings
FROM (SELECT word, file_name, "offset" FROM occ) GROUP BY word
