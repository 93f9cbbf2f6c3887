-- Each film's genre-group mean ROI clipped to the 5th-95th percentile band.
WITH v AS (
  SELECT movie_id FROM overview_vectors
  WHERE model = 'text-encoder-mini-384' AND embedding IS NOT NULL AND len(embedding) = 384 GROUP BY movie_id),
f AS (
  SELECT m.id, (m.revenue - m.budget)::DOUBLE / m.budget AS roi,
         coalesce((SELECT min(genre_id) FROM movie_genres mg WHERE mg.movie_id = m.id), -1)::INTEGER AS cluster
  FROM movies m JOIN v ON v.movie_id = m.id WHERE m.budget > 0 AND m.revenue > 0),
gm AS (SELECT cluster, avg(roi) AS group_mean FROM f GROUP BY cluster),
b AS (SELECT quantile_cont(roi, 0.05) AS p_lo, quantile_cont(roi, 0.95) AS p_hi FROM f)
SELECT f.id, f.cluster, f.roi, gm.group_mean, least(greatest(gm.group_mean, b.p_lo), b.p_hi) AS clipped
FROM f JOIN gm USING (cluster), b
