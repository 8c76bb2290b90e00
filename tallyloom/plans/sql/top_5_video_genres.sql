-- The 5 genres with the highest mean rating, ties to the smaller genre.
WITH a AS (SELECT genre, AVG(rating) AS average FROM videos GROUP BY genre)
SELECT genre, average, CAST(rk AS INTEGER) AS rank FROM (
  SELECT genre, average, row_number() OVER (ORDER BY average DESC, genre) AS rk FROM a
  WHERE genre IS NOT NULL AND average IS NOT NULL) WHERE rk <= 5
