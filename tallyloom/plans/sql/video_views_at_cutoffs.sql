-- Views of each video by its last crawl at or before each of four cut-off times.
WITH t AS (SELECT unnest([TIMESTAMP '2023-07-01', TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', TIMESTAMP '2025-01-01']) AS cutoff)
SELECT cutoff, video_id, views, crawled_at FROM t JOIN videos ON crawled_at <= cutoff WHERE views IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cutoff, video_id ORDER BY crawled_at DESC, views DESC) = 1
