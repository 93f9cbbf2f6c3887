-- ROI and profitability flag of every stored film.
SELECT id, budget, revenue,
       CASE WHEN budget > 0 AND revenue IS NOT NULL THEN (revenue - budget)::DOUBLE / budget END AS roi,
       CASE WHEN budget > 0 AND revenue IS NOT NULL AND (revenue - budget)::DOUBLE / budget > 0 THEN 1 ELSE 0 END AS is_profitable
FROM movies
