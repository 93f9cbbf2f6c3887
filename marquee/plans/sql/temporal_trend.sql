-- Films and mean ROI per release year and per decade of the modelling population.
WITH pop AS (
  SELECT year(release_date)::INTEGER AS y, (revenue - budget)::DOUBLE / budget AS roi FROM movies
  WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL)
SELECT 'year' AS grain, y AS period, count(*)::BIGINT AS n_movies, avg(roi) AS mean_roi FROM pop GROUP BY y
UNION ALL
SELECT 'decade', (floor(y / 10) * 10)::INTEGER, count(*)::BIGINT, avg(roi) FROM pop GROUP BY 2
