-- Thirty-minute runtime windows centred on multiples of thirty.
WITH pop AS (SELECT id, runtime FROM movies WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL),
m AS (SELECT max(runtime) AS mx FROM pop),
c AS (SELECT unnest(range(30, (ceil(mx / 30.0) * 30)::INTEGER + 1, 30)) AS c, (ceil(mx / 30.0) * 30)::INTEGER AS top FROM m WHERE mx > 0)
SELECT id, 'runtime_' || (c - 15) || '_' || (c + 15) AS feature,
       CASE WHEN runtime >= c - 15 AND (runtime < c + 15 OR (c = top AND runtime = c + 15)) THEN 1 ELSE 0 END AS value
FROM pop, c
