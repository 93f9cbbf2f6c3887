-- The modelling population with ROI and release year.
SELECT id, title, budget, revenue,
       CASE WHEN budget > 0 THEN (revenue - budget)::DOUBLE / budget END AS roi,
       year(release_date)::INTEGER AS release_year
FROM movies
WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL
