-- Signed log, inverse hyperbolic sine and shifted log of ROI.
WITH pop AS (SELECT id, (revenue - budget)::DOUBLE / budget AS roi FROM movies
             WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL),
s AS (SELECT CASE WHEN min(roi) <= 0 THEN 1e-6 - min(roi) ELSE 0.0 END AS shift FROM pop)
SELECT id, roi, sign(roi) * ln(1 + abs(roi)) AS signed_log1p, asinh(roi) AS asinh, ln(roi + shift) AS log_shift, shift
FROM pop, s
