-- Accepted video feed rows: 7+ pipe pieces with numeric fields by position.
WITH r AS (SELECT file_path, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS record FROM feed_lines WHERE regexp_extract(file_path, '([^/]*)$', 1) = 'videos.txt'), p AS (SELECT *, regexp_extract_all(record, '[^|]+') AS t FROM r),
q AS (SELECT file_path, line_no, t[1] AS video_id, t[2] AS uploader, CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS INTEGER) END AS age_days, t[4] AS genre,
             CASE WHEN regexp_full_match(t[5], '[+-]?[0-9]+') THEN TRY_CAST(t[5] AS INTEGER) END AS length_s, CASE WHEN regexp_full_match(t[6], '[+-]?[0-9]+') THEN TRY_CAST(t[6] AS BIGINT) END AS views, CASE WHEN regexp_full_match(t[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[7] AS DOUBLE) END AS rating
      FROM p WHERE len(t) >= 7)
SELECT * FROM q WHERE age_days IS NOT NULL AND length_s IS NOT NULL AND views IS NOT NULL AND rating IS NOT NULL
