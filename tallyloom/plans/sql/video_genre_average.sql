-- Mean rating per exact genre value.
SELECT genre, AVG(rating) AS average FROM videos GROUP BY genre
