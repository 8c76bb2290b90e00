-- Occurrences of each genre piece over all movie rows.
SELECT genre, COUNT(*) AS count FROM (SELECT unnest(list_filter(string_split(genres, '|'), lambda p: p <> '')) AS genre FROM movies WHERE genres IS NOT NULL)
GROUP BY genre
