-- Lines of every text file: LF or CRLF terminated, no empty line after a final terminator.
WITH f AS (
  SELECT file_name, string_split(body, chr(10)) AS raw,
         CASE WHEN body = '' THEN 0
              WHEN suffix(body, chr(10)) THEN len(string_split(body, chr(10))) - 1
              ELSE len(string_split(body, chr(10))) END AS n
  FROM text_files
), e AS (
  SELECT file_name, raw, unnest(generate_series(1, n)) AS i FROM f WHERE n > 0
), l AS (
  SELECT file_name, CAST(i - 1 AS BIGINT) AS line_no,
         CASE WHEN i < len(raw) AND suffix(raw[i], chr(13)) THEN left(raw[i], length(raw[i]) - 1)
              ELSE raw[i] END AS line,
         CAST(SUM(strlen(raw[i]) + 1) OVER (PARTITION BY file_name ORDER BY i) - (strlen(raw[i]) + 1) AS BIGINT) AS line_offset
  FROM e
)
SELECT file_name, line_no, line FROM l
