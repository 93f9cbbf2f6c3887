-- Number of groups, noise films, grouped films and grouping rate.
WITH v AS (
  SELECT movie_id FROM overview_vectors
  WHERE model = 'text-encoder-mini-384' AND embedding IS NOT NULL AND len(embedding) = 384 GROUP BY movie_id),
f AS (
  SELECT m.id, coalesce((SELECT min(genre_id) FROM movie_genres mg WHERE mg.movie_id = m.id), -1)::INTEGER AS cluster
  FROM movies m JOIN v ON v.movie_id = m.id WHERE m.budget > 0 AND m.revenue > 0)
SELECT count(DISTINCT cluster) FILTER (WHERE cluster >= 0)::BIGINT AS n_clusters,
       count(*) FILTER (WHERE cluster = -1)::BIGINT AS n_noise,
       count(*) FILTER (WHERE cluster <> -1)::BIGINT AS n_clustered,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE cluster <> -1))::DOUBLE / count(*) END AS clustering_rate
FROM f
