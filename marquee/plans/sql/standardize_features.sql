-- Z-scores of budget_log, budget_per_minute and runtime with population std.
WITH pop AS (
  SELECT id, ln(1 + budget::DOUBLE) AS budget_log,
         CASE WHEN runtime > 0 THEN budget::DOUBLE / runtime ELSE 0.0 END AS budget_per_minute,
         coalesce(runtime, 0)::DOUBLE AS runtime
  FROM movies WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL),
long AS (
  SELECT id, 'budget_log' AS feature, budget_log AS x FROM pop UNION ALL
  SELECT id, 'budget_per_minute', budget_per_minute FROM pop UNION ALL
  SELECT id, 'runtime', runtime FROM pop),
s AS (SELECT feature, avg(x) AS m, stddev_pop(x) AS sd FROM long GROUP BY feature)
SELECT id, feature, CASE WHEN sd = 0 OR sd IS NULL THEN x - m ELSE (x - m) / sd END AS z
FROM long JOIN s USING (feature)
