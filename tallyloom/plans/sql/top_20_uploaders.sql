-- The 20 uploaders with the highest mean rating and their rating counts.
WITH a AS (SELECT uploader, AVG(rating) AS average, COUNT(rating) AS n FROM videos GROUP BY uploader)
SELECT uploader, average, n, CAST(rk AS INTEGER) AS rank FROM (
  SELECT uploader, average, n, row_number() OVER (ORDER BY average DESC, uploader) AS rk FROM a WHERE n > 0)
WHERE rk <= 20
