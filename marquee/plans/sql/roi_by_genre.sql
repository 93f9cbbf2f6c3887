-- Mean ROI of the fifteen commonest genres with at least ten films in the modelling population.
WITH pop AS (
  SELECT id, (revenue - budget)::DOUBLE / budget AS roi FROM movies
  WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL),
fg AS (SELECT DISTINCT mg.movie_id, g.name AS genre FROM movie_genres mg JOIN genres g ON g.id = mg.genre_id),
per AS (SELECT genre, count(*)::BIGINT AS n_movies, avg(roi) AS mean_roi FROM pop JOIN fg ON fg.movie_id = pop.id GROUP BY genre),
ranked AS (SELECT row_number() OVER (ORDER BY n_movies DESC, genre COLLATE "C")::INTEGER AS rank, * FROM per)
SELECT rank, genre, n_movies, mean_roi FROM ranked WHERE rank <= 15 AND n_movies >= 10
