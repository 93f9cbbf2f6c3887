-- Headline figures of the modelling population.
WITH pop AS (
  SELECT m.*, (revenue - budget)::DOUBLE / budget AS roi, year(release_date) AS release_year,
         coalesce(CASE WHEN json_valid(production_countries) AND json_type(production_countries) = 'ARRAY'
                       THEN json_extract_string(production_countries, '$[0].name') END, 'Unknown') AS main_country
  FROM movies m WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL),
fg AS (
  SELECT DISTINCT mg.movie_id, g.name FROM movie_genres mg JOIN genres g ON g.id = mg.genre_id
  WHERE mg.movie_id IN (SELECT id FROM pop)),
sets AS (SELECT movie_id, list(name ORDER BY name) AS gs FROM fg GROUP BY movie_id)
SELECT count(*)::BIGINT AS n_movies,
       count(*) FILTER (WHERE roi > 0)::BIGINT AS n_profitable,
       (count(*) FILTER (WHERE roi > 0))::DOUBLE / count(*) AS profitable_rate,
       avg(roi) AS mean_roi, median(roi)::DOUBLE AS median_roi,
       avg(budget)::DOUBLE AS mean_budget, avg(revenue)::DOUBLE AS mean_revenue,
       min(release_year)::INTEGER AS min_year, max(release_year)::INTEGER AS max_year,
       min(budget) AS min_budget, max(budget) AS max_budget,
       min(revenue) AS min_revenue, max(revenue) AS max_revenue,
       (SELECT count(DISTINCT name) FROM fg)::BIGINT AS n_genres,
       (SELECT count(DISTINCT gs) FROM sets)::BIGINT AS n_genre_sets,
       count(DISTINCT main_country)::BIGINT AS n_countries,
       count(DISTINCT original_language)::BIGINT AS n_languages
FROM pop
