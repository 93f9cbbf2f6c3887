-- The three films nearest each genre group's mean vector.
WITH v AS (
  SELECT movie_id, arg_max(embedding, created_at) AS embedding FROM overview_vectors
  WHERE model = 'text-encoder-mini-384' AND embedding IS NOT NULL AND len(embedding) = 384 GROUP BY movie_id),
f AS (
  SELECT m.id, m.title, v.embedding,
         coalesce((SELECT min(genre_id) FROM movie_genres mg WHERE mg.movie_id = m.id), -1)::INTEGER AS cluster
  FROM movies m JOIN v ON v.movie_id = m.id WHERE m.budget > 0 AND m.revenue > 0),
ex AS (SELECT f.cluster, f.id, u.i, f.embedding[u.i]::DOUBLE AS x FROM f, range(1, 385) u(i) WHERE f.cluster <> -1),
c AS (SELECT cluster, i, avg(x) AS m FROM ex GROUP BY cluster, i),
d AS (SELECT ex.cluster, ex.id, sqrt(sum((ex.x - c.m) * (ex.x - c.m))) AS distance FROM ex JOIN c USING (cluster, i) GROUP BY ex.cluster, ex.id),
r AS (SELECT d.*, row_number() OVER (PARTITION BY cluster ORDER BY round(distance, 9), id)::INTEGER AS rank FROM d)
SELECT r.cluster, r.rank, r.id AS movie_id, m.title, r.distance FROM r JOIN movies m ON m.id = r.id WHERE r.rank <= 3
