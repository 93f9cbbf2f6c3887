-- Films per genre with the mean and median count over all genres.
WITH per AS (
  SELECT g.id AS genre_id, g.name, count(mg.movie_id)::BIGINT AS movie_count
  FROM genres g LEFT JOIN movie_genres mg ON mg.genre_id = g.id
  GROUP BY g.id, g.name)
SELECT genre_id, name, movie_count,
       (SELECT count(*) FROM per)::BIGINT AS n_genres,
       (SELECT avg(movie_count) FROM per)::DOUBLE AS mean_count,
       (SELECT median(movie_count) FROM per)::DOUBLE AS median_count
FROM per
