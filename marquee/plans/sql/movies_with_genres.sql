-- Every film with its distinct genre names, sorted, joined by ', '.
WITH g AS (
  SELECT mg.movie_id, string_agg(DISTINCT gn.name, ', ' ORDER BY gn.name COLLATE "C") AS genres
  FROM movie_genres mg JOIN genres gn ON gn.id = mg.genre_id
  GROUP BY mg.movie_id)
SELECT m.id, m.title, m.popularity, g.genres
FROM movies m LEFT JOIN g ON g.movie_id = m.id
