-- One row per non-empty genre piece of each movie row with its position.
SELECT movie_id, CAST(i - 1 AS INTEGER) AS position, g[i] AS genre
FROM (SELECT movie_id, g, unnest(generate_series(1, len(g))) AS i
      FROM (SELECT movie_id, list_filter(string_split(genres, '|'), lambda p: p <> '') AS g FROM movies WHERE genres IS NOT NULL) WHERE len(g) > 0)
