-- Metrics of revenue = 2.5 x budget on the id split.
WITH pop AS (
  SELECT CASE WHEN id % 5 = 0 THEN 'test' ELSE 'train' END AS split, revenue::DOUBLE AS y, budget * 2.5 AS p
  FROM movies WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL),
per AS (
  SELECT split, count(*)::BIGINT AS n, sum((y - p) * (y - p)) AS sse, var_pop(y) * count(*) AS sst,
         avg(abs(y - p)) AS mae, avg(y) AS mean_y
  FROM pop GROUP BY split),
m AS (SELECT split, n, CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2, sqrt(sse / n) AS rmse, mae,
             CASE WHEN mean_y <> 0 THEN mae / mean_y END AS mae_share FROM per)
SELECT split, n, r2, rmse, mae, mae_share,
       (SELECT max(r2) FILTER (WHERE split = 'train') - max(r2) FILTER (WHERE split = 'test') FROM m) AS r2_gap
FROM m
