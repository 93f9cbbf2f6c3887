-- All pairs of films whose usable vectors have cosine similarity of at least 0.6.
WITH v AS (
  SELECT movie_id, arg_max(embedding, created_at)::DOUBLE[] AS e FROM overview_vectors
  WHERE model = 'text-encoder-mini-384' AND embedding IS NOT NULL AND len(embedding) = 384 GROUP BY movie_id),
s AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b,
         CASE WHEN list_dot_product(a.e, a.e) = 0 OR list_dot_product(b.e, b.e) = 0 THEN 0.0
              ELSE list_dot_product(a.e, b.e) / sqrt(list_dot_product(a.e, a.e) * list_dot_product(b.e, b.e)) END AS similarity
  FROM v a JOIN v b ON a.movie_id < b.movie_id)
SELECT * FROM s WHERE similarity >= 0.6
