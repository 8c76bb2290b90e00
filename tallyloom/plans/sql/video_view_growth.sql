-- Views gained between the first and last crawl of videos crawled at several times.
WITH t AS (SELECT video_id, crawled_at, MAX(views) AS views FROM videos WHERE views IS NOT NULL GROUP BY ALL),
g AS (SELECT video_id, MIN(crawled_at) AS a, MAX(crawled_at) AS b, arg_max(views, crawled_at) - arg_min(views, crawled_at) AS gained
      FROM t GROUP BY video_id HAVING COUNT(*) > 1)
SELECT video_id, a AS first_crawled_at, b AS last_crawled_at, gained AS views_gained, gained * 86400e6 / (epoch_us(b) - epoch_us(a)) AS views_per_day FROM g
