-- Pairwise-complete Pearson correlations between the numeric movies columns.
WITH c AS (SELECT budget::DOUBLE AS budget, revenue::DOUBLE AS revenue, runtime::DOUBLE AS runtime,
                  popularity, vote_average, vote_count::DOUBLE AS vote_count FROM movies),
pairs AS (
  SELECT 'budget' AS col_a, 'revenue' AS col_b, budget AS a, revenue AS b FROM c UNION ALL
  SELECT 'budget', 'runtime', budget, runtime FROM c UNION ALL
  SELECT 'budget', 'popularity', budget, popularity FROM c UNION ALL
  SELECT 'budget', 'vote_average', budget, vote_average FROM c UNION ALL
  SELECT 'budget', 'vote_count', budget, vote_count FROM c UNION ALL
  SELECT 'revenue', 'runtime', revenue, runtime FROM c UNION ALL
  SELECT 'revenue', 'popularity', revenue, popularity FROM c UNION ALL
  SELECT 'revenue', 'vote_average', revenue, vote_average FROM c UNION ALL
  SELECT 'revenue', 'vote_count', revenue, vote_count FROM c UNION ALL
  SELECT 'runtime', 'popularity', runtime, popularity FROM c UNION ALL
  SELECT 'runtime', 'vote_average', runtime, vote_average FROM c UNION ALL
  SELECT 'runtime', 'vote_count', runtime, vote_count FROM c UNION ALL
  SELECT 'popularity', 'vote_average', popularity, vote_average FROM c UNION ALL
  SELECT 'popularity', 'vote_count', popularity, vote_count FROM c UNION ALL
  SELECT 'vote_average', 'vote_count', vote_average, vote_count FROM c),
s AS (
  SELECT col_a, col_b, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL)::BIGINT AS n,
         covar_pop(a, b) AS cv, var_pop(CASE WHEN b IS NOT NULL THEN a END) AS va, var_pop(CASE WHEN a IS NOT NULL THEN b END) AS vb
  FROM pairs GROUP BY col_a, col_b)
SELECT col_a, col_b, n,
       CASE WHEN n >= 2 AND va > 0 AND vb > 0 THEN least(1.0, greatest(-1.0, cv / sqrt(va * vb))) END AS r,
       coalesce(abs(CASE WHEN n >= 2 AND va > 0 AND vb > 0 THEN least(1.0, greatest(-1.0, cv / sqrt(va * vb))) END) > 0.5, false) AS strong
FROM s
