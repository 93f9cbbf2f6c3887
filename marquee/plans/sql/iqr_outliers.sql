-- Box-plot statistics and outlier counts for runtime, budget and revenue.
WITH long AS (
  SELECT 'runtime' AS column_name, runtime::DOUBLE AS v FROM movies WHERE runtime IS NOT NULL UNION ALL
  SELECT 'budget', budget::DOUBLE FROM movies WHERE budget IS NOT NULL UNION ALL
  SELECT 'revenue', revenue::DOUBLE FROM movies WHERE revenue IS NOT NULL),
q AS (
  SELECT column_name, count(*)::BIGINT AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY column_name)
SELECT q.column_name, n, q1, median, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM long l WHERE l.column_name = q.column_name
          AND (l.v < q.q1 - 1.5 * (q.q3 - q.q1) OR l.v > q.q3 + 1.5 * (q.q3 - q.q1)))::BIGINT AS n_outliers,
       100.0 * (SELECT count(*) FROM long l WHERE l.column_name = q.column_name
          AND (l.v < q.q1 - 1.5 * (q.q3 - q.q1) OR l.v > q.q3 + 1.5 * (q.q3 - q.q1))) / n AS pct
FROM q
