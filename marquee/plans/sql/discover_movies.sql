-- Page 1 of the commonest release year's films linked to the commonest linked genre, by popularity.
WITH y AS (SELECT year(release_date) AS y FROM movies WHERE release_date IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
g AS (SELECT mg.genre_id FROM movie_genres mg JOIN genres gn ON gn.id = mg.genre_id
      GROUP BY mg.genre_id, gn.api_id ORDER BY count(*) DESC, gn.api_id LIMIT 1),
c AS (SELECT m.id, m.title, m.popularity FROM movies m, y
      WHERE year(m.release_date) = y.y AND m.id IN (SELECT movie_id FROM movie_genres WHERE genre_id = (SELECT genre_id FROM g)))
SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST, id)::INTEGER AS position, id, title, popularity
FROM c ORDER BY position LIMIT 20
