-- The 5 most frequent movie genres, ties to the bytewise smaller genre.
WITH c AS (SELECT genre, COUNT(*) AS count FROM (SELECT unnest(list_filter(string_split(genres, '|'), lambda p: p <> '')) AS genre FROM movies
           WHERE genres IS NOT NULL) GROUP BY genre)
SELECT genre, count, CAST(rk AS INTEGER) AS rank FROM (
  SELECT genre, count, row_number() OVER (ORDER BY count DESC, genre) AS rk FROM c) WHERE rk <= 5
