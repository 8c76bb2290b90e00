-- The 10 genres of video feed records with the highest mean rating.
WITH r AS (SELECT file_path, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS record FROM feed_lines WHERE regexp_extract(file_path, '([^/]*)$', 1) = 'videos.txt'), p AS (SELECT regexp_extract_all(record, '[^|]+') AS t FROM r),
q AS (SELECT coalesce(t[4], '') AS genre, CASE WHEN regexp_full_match(regexp_replace(t[len(t)], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(t[len(t)], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS rating FROM p),
a AS (SELECT genre, AVG(rating) AS average FROM q WHERE rating IS NOT NULL GROUP BY genre)
SELECT genre, average, CAST(rk AS INTEGER) AS rank FROM (
  SELECT genre, average, row_number() OVER (ORDER BY average DESC, genre) AS rk FROM a) WHERE rk <= 10
