-- The ten films closest by cosine to the first non-zero usable vector (by film id).
WITH v AS (
  SELECT movie_id, arg_max(embedding, created_at)::DOUBLE[] AS e FROM overview_vectors
  WHERE model = 'text-encoder-mini-384' AND embedding IS NOT NULL AND len(embedding) = 384 GROUP BY movie_id),
q AS (SELECT e AS q FROM v WHERE list_dot_product(e, e) > 0 ORDER BY movie_id LIMIT 1),
s AS (
  SELECT v.movie_id,
         CASE WHEN list_dot_product(v.e, v.e) = 0 THEN 0.0
              ELSE list_dot_product(v.e, q.q) / sqrt(list_dot_product(v.e, v.e) * list_dot_product(q.q, q.q)) END AS similarity
  FROM v, q),
top AS (SELECT *, row_number() OVER (ORDER BY similarity DESC, movie_id)::INTEGER AS rank FROM s)
SELECT top.rank, top.movie_id, m.title, m.release_date, top.similarity
FROM top LEFT JOIN movies m ON m.id = top.movie_id WHERE top.rank <= 10
