-- Films with positive revenue and a real budget, with genre and keyword text and ROI.
WITH g AS (
  SELECT mg.movie_id, string_agg(DISTINCT gn.name, ' ' ORDER BY gn.name COLLATE "C") AS genres
  FROM movie_genres mg JOIN genres gn ON gn.id = mg.genre_id GROUP BY mg.movie_id),
k AS (
  SELECT movie_id, string_agg(name, ' ' ORDER BY name COLLATE "C") AS keywords
  FROM movie_keywords WHERE trim(name) <> '' GROUP BY movie_id)
SELECT m.id, m.title, m.tagline, m.overview, coalesce(g.genres, '') AS genres,
       coalesce(k.keywords, '') AS keywords,
       (m.revenue - m.budget)::DOUBLE / m.budget AS roi, m.revenue
FROM movies m LEFT JOIN g ON g.movie_id = m.id LEFT JOIN k ON k.movie_id = m.id
WHERE m.budget >= 100000 AND m.revenue > 0
