-- The ten films of the modelling population with the highest ROI.
WITH pop AS (
  SELECT id, title, budget, revenue, (revenue - budget)::DOUBLE / budget AS roi FROM movies
  WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL)
SELECT row_number() OVER (ORDER BY roi DESC, id)::INTEGER AS rank, id, title, budget, revenue, roi
FROM pop WHERE roi IS NOT NULL ORDER BY roi DESC, id LIMIT 10
