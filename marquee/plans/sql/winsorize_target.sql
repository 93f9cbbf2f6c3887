-- ROI clipped at the 0th and 95th percentiles with counts of clipped films.
WITH pop AS (SELECT id, (revenue - budget)::DOUBLE / budget AS roi FROM movies
             WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL),
b AS (SELECT quantile_cont(roi, 0.0) AS p_lo, quantile_cont(roi, 0.95) AS p_hi FROM pop)
SELECT id, roi, least(greatest(roi, p_lo), p_hi) AS clipped, p_lo, p_hi,
       (SELECT count(*) FROM pop, b WHERE roi < p_lo)::BIGINT AS n_low,
       (SELECT count(*) FROM pop, b WHERE roi > p_hi)::BIGINT AS n_high
FROM pop, b
