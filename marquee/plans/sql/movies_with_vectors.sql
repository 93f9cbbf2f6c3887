-- Films with a usable synopsis vector and positive budget and revenue, with genres and ROI.
WITH v AS (
  SELECT movie_id, arg_max(embedding, created_at) AS embedding FROM overview_vectors
  WHERE model = 'text-encoder-mini-384' AND embedding IS NOT NULL AND len(embedding) = 384 GROUP BY movie_id),
g AS (
  SELECT mg.movie_id, string_agg(DISTINCT gn.name, ', ' ORDER BY gn.name COLLATE "C") AS genres
  FROM movie_genres mg JOIN genres gn ON gn.id = mg.genre_id GROUP BY mg.movie_id)
SELECT m.id, m.title, g.genres, (m.revenue - m.budget)::DOUBLE / m.budget AS roi, v.embedding
FROM movies m JOIN v ON v.movie_id = m.id LEFT JOIN g ON g.movie_id = m.id
WHERE m.budget > 0 AND m.revenue > 0
