-- Each video's latest crawl, ties to most views then greatest remaining columns.
SELECT video_id, uploader, age_days, genre, length_s, views, rating, ratings, comments, crawled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY crawled_at DESC NULLS LAST, views DESC NULLS LAST,
    uploader DESC NULLS LAST, age_days DESC NULLS LAST, genre DESC NULLS LAST, length_s DESC NULLS LAST,
    rating DESC NULLS LAST, ratings DESC NULLS LAST, comments DESC NULLS LAST) AS rn FROM videos) WHERE rn = 1
