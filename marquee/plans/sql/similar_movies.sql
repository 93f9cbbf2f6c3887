-- For the five most popular films with a usable vector, the ten most similar other films.
WITH v AS (
  SELECT movie_id, arg_max(embedding, created_at)::DOUBLE[] AS e FROM overview_vectors
  WHERE model = 'text-encoder-mini-384' AND embedding IS NOT NULL AND len(embedding) = 384 GROUP BY movie_id),
probes AS (
  SELECT v.movie_id AS probe_id, v.e AS pe FROM v JOIN movies m ON m.id = v.movie_id
  ORDER BY m.popularity DESC NULLS LAST, m.id LIMIT 5),
s AS (
  SELECT p.probe_id, v.movie_id,
         CASE WHEN list_dot_product(v.e, v.e) = 0 OR list_dot_product(p.pe, p.pe) = 0 THEN 0.0
              ELSE list_dot_product(v.e, p.pe) / sqrt(list_dot_product(v.e, v.e) * list_dot_product(p.pe, p.pe)) END AS similarity
  FROM probes p, v WHERE v.movie_id <> p.probe_id),
top AS (SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY similarity DESC, movie_id)::INTEGER AS rank FROM s)
SELECT top.probe_id, top.rank, top.movie_id, m.title, top.similarity
FROM top LEFT JOIN movies m ON m.id = top.movie_id WHERE top.rank <= 10
