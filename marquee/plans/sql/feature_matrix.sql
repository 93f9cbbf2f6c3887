-- The pre-release feature matrix in long form with the ROI target.
WITH pop AS (
  SELECT id, budget, runtime, adult, original_language, (revenue - budget)::DOUBLE / budget AS roi,
         coalesce(CASE WHEN json_valid(production_countries) AND json_type(production_countries) = 'ARRAY'
                       THEN json_extract_string(production_countries, '$[0].name') END, 'Unknown') AS country
  FROM movies WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL),
fg AS (SELECT DISTINCT mg.movie_id, g.name FROM movie_genres mg JOIN genres g ON g.id = mg.genre_id WHERE mg.movie_id IN (SELECT id FROM pop)),
vg AS (SELECT * FROM (SELECT name AS v, row_number() OVER (ORDER BY count(*) DESC, name COLLATE "C") AS r FROM fg GROUP BY name) WHERE r <= 10),
vc AS (SELECT * FROM (SELECT country AS v, row_number() OVER (ORDER BY count(*) DESC, country COLLATE "C") AS r FROM pop GROUP BY country) WHERE r <= 10),
vl AS (SELECT * FROM (SELECT original_language AS v, row_number() OVER (ORDER BY count(*) DESC, original_language COLLATE "C") AS r
       FROM pop WHERE original_language IS NOT NULL GROUP BY original_language) WHERE r <= 10),
n AS (SELECT (SELECT count(*) FROM vg) AS ng, (SELECT count(*) FROM vc) AS nc, (SELECT count(*) FROM vl) AS nl),
m AS (SELECT max(runtime) AS mx FROM pop),
c AS (SELECT unnest(range(30, (ceil(mx / 30.0) * 30)::INTEGER + 1, 30)) AS c, (ceil(mx / 30.0) * 30)::INTEGER AS top FROM m WHERE mx > 0),
rows AS (
  SELECT id, 1 AS position, 'budget_log' AS feature, ln(1 + budget::DOUBLE) AS value, roi FROM pop UNION ALL
  SELECT id, 2, 'budget_per_minute', CASE WHEN runtime > 0 THEN budget::DOUBLE / runtime ELSE 0.0 END, roi FROM pop UNION ALL
  SELECT id, 3, 'runtime', coalesce(runtime, 0)::DOUBLE, roi FROM pop UNION ALL
  SELECT id, 4, 'is_adult', CASE WHEN adult THEN 1.0 ELSE 0.0 END, roi FROM pop UNION ALL
  SELECT pop.id, 4 + vg.r, 'genre_' || replace(lower(vg.v), ' ', '_'),
         CASE WHEN EXISTS (SELECT 1 FROM fg WHERE fg.movie_id = pop.id AND fg.name = vg.v) THEN 1.0 ELSE 0.0 END, roi
  FROM pop, vg UNION ALL
  SELECT pop.id, 4 + n.ng + vc.r, 'country_' || replace(lower(vc.v), ' ', '_'),
         CASE WHEN pop.country = vc.v THEN 1.0 ELSE 0.0 END, roi FROM pop, vc, n UNION ALL
  SELECT pop.id, 4 + n.ng + n.nc + vl.r, 'language_' || replace(lower(vl.v), ' ', '_'),
         CASE WHEN pop.original_language IS NOT DISTINCT FROM vl.v THEN 1.0 ELSE 0.0 END, roi FROM pop, vl, n UNION ALL
  SELECT pop.id, 4 + n.ng + n.nc + n.nl + (c.c // 30), 'runtime_' || (c.c - 15) || '_' || (c.c + 15),
         CASE WHEN pop.runtime >= c.c - 15 AND (pop.runtime < c.c + 15 OR (c.c = c.top AND pop.runtime = c.c + 15)) THEN 1.0 ELSE 0.0 END, roi
  FROM pop, c, n)
SELECT id, position::INTEGER AS position, feature, value, roi AS target FROM rows
