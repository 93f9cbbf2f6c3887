-- The fifteen main countries with the best mean ROI among those with at least twenty films.
WITH pop AS (
  SELECT (revenue - budget)::DOUBLE / budget AS roi,
         coalesce(CASE WHEN json_valid(production_countries) AND json_type(production_countries) = 'ARRAY'
                       THEN json_extract_string(production_countries, '$[0].name') END, 'Unknown') AS country
  FROM movies WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL),
per AS (SELECT country, count(*)::BIGINT AS n_movies, avg(roi) AS mean_roi FROM pop GROUP BY country HAVING count(*) >= 20),
ranked AS (SELECT row_number() OVER (ORDER BY mean_roi DESC, country COLLATE "C")::INTEGER AS rank, * FROM per)
SELECT rank, country, n_movies, mean_roi FROM ranked WHERE rank <= 15
