-- Share of each genre group's films whose ROI exceeds 2.
WITH v AS (
  SELECT movie_id, arg_max(embedding, created_at) AS embedding FROM overview_vectors
  WHERE model = 'text-encoder-mini-384' AND embedding IS NOT NULL AND len(embedding) = 384 GROUP BY movie_id),
f AS (
  SELECT m.id, (m.revenue - m.budget)::DOUBLE / m.budget AS roi,
         coalesce((SELECT min(genre_id) FROM movie_genres mg WHERE mg.movie_id = m.id), -1)::INTEGER AS cluster
  FROM movies m JOIN v ON v.movie_id = m.id WHERE m.budget > 0 AND m.revenue > 0)
SELECT cluster, count(*)::BIGINT AS n_movies, count(*) FILTER (WHERE roi > 2.0)::BIGINT AS n_profitable,
       (count(*) FILTER (WHERE roi > 2.0))::DOUBLE / count(*) AS share
FROM f GROUP BY cluster
