-- Per genre group: size, ROI, revenue, budget and rating statistics and the three commonest genres.
WITH v AS (
  SELECT movie_id FROM overview_vectors
  WHERE model = 'text-encoder-mini-384' AND embedding IS NOT NULL AND len(embedding) = 384 GROUP BY movie_id),
f AS (
  SELECT m.id, m.revenue, m.budget, m.vote_average, (m.revenue - m.budget)::DOUBLE / m.budget AS roi,
         coalesce((SELECT min(genre_id) FROM movie_genres mg WHERE mg.movie_id = m.id), -1)::INTEGER AS cluster
  FROM movies m JOIN v ON v.movie_id = m.id WHERE m.budget > 0 AND m.revenue > 0),
gc AS (
  SELECT f.cluster, g.name AS genre, count(DISTINCT f.id) AS n
  FROM f JOIN movie_genres mg ON mg.movie_id = f.id JOIN genres g ON g.id = mg.genre_id GROUP BY 1, 2),
top AS (
  SELECT cluster, string_agg(genre, ', ' ORDER BY r) AS top_genres FROM (
    SELECT cluster, genre, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, genre COLLATE "C") AS r FROM gc)
  WHERE r <= 3 GROUP BY cluster),
s AS (
  SELECT cluster, count(*)::BIGINT AS n_movies, avg(roi) AS roi_mean, median(roi)::DOUBLE AS roi_median,
         stddev_samp(roi) AS roi_std, min(roi) AS roi_min, max(roi) AS roi_max,
         avg(revenue)::DOUBLE AS revenue_mean, median(revenue::DOUBLE) AS revenue_median, stddev_samp(revenue::DOUBLE) AS revenue_std,
         avg(budget)::DOUBLE AS budget_mean, avg(vote_average) AS vote_average_mean
  FROM f GROUP BY cluster)
SELECT s.*, CASE WHEN s.cluster = -1 THEN 'Noise' ELSE coalesce(top.top_genres, '') END AS top_genres,
       CASE WHEN roi_mean <> 0 AND roi_std IS NOT NULL THEN roi_std / roi_mean END AS roi_cv
FROM s LEFT JOIN top USING (cluster)
