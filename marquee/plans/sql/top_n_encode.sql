-- Multi-hot top-10 genres and one-hot top-10 main countries and languages of the modelling population.
WITH pop AS (
  SELECT id, original_language,
         coalesce(CASE WHEN json_valid(production_countries) AND json_type(production_countries) = 'ARRAY'
                       THEN json_extract_string(production_countries, '$[0].name') END, 'Unknown') AS country
  FROM movies WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL),
fg AS (SELECT DISTINCT mg.movie_id, g.name FROM movie_genres mg JOIN genres g ON g.id = mg.genre_id WHERE mg.movie_id IN (SELECT id FROM pop)),
vg AS (SELECT name AS v, row_number() OVER (ORDER BY count(*) DESC, name COLLATE "C") AS r FROM fg GROUP BY name),
vc AS (SELECT country AS v, row_number() OVER (ORDER BY count(*) DESC, country COLLATE "C") AS r FROM pop GROUP BY country),
vl AS (SELECT original_language AS v, row_number() OVER (ORDER BY count(*) DESC, original_language COLLATE "C") AS r
       FROM pop WHERE original_language IS NOT NULL GROUP BY original_language)
SELECT pop.id, 'genre_' || replace(lower(vg.v), ' ', '_') AS feature,
       CASE WHEN EXISTS (SELECT 1 FROM fg WHERE fg.movie_id = pop.id AND fg.name = vg.v) THEN 1 ELSE 0 END AS value
FROM pop, vg WHERE vg.r <= 10
UNION ALL
SELECT pop.id, 'country_' || replace(lower(vc.v), ' ', '_'), CASE WHEN pop.country = vc.v THEN 1 ELSE 0 END FROM pop, vc WHERE vc.r <= 10
UNION ALL
SELECT pop.id, 'language_' || replace(lower(vl.v), ' ', '_'), CASE WHEN pop.original_language IS NOT DISTINCT FROM vl.v THEN 1 ELSE 0 END
FROM pop, vl WHERE vl.r <= 10
