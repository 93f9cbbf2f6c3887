-- Count, mean, sample std, min, linear quartiles and max of each numeric column.
WITH long AS (
  SELECT 'budget' AS column_name, budget::DOUBLE AS v FROM movies UNION ALL
  SELECT 'revenue', revenue::DOUBLE FROM movies UNION ALL
  SELECT 'runtime', runtime::DOUBLE FROM movies UNION ALL
  SELECT 'popularity', popularity FROM movies UNION ALL
  SELECT 'vote_average', vote_average FROM movies UNION ALL
  SELECT 'vote_count', vote_count::DOUBLE FROM movies)
SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY column_name
