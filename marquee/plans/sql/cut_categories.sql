-- Right-closed runtime and budget categories of the modelling population.
SELECT id,
       CASE WHEN runtime > 0 AND runtime <= 90 THEN 'short' WHEN runtime > 90 AND runtime <= 120 THEN 'medium'
            WHEN runtime > 120 AND runtime <= 150 THEN 'long' WHEN runtime > 150 THEN 'very_long' END AS runtime_category,
       CASE WHEN budget > 0 AND budget <= 1000000 THEN 'low' WHEN budget > 1000000 AND budget <= 10000000 THEN 'medium'
            WHEN budget > 10000000 AND budget <= 50000000 THEN 'high' WHEN budget > 50000000 THEN 'very_high' END AS budget_category
FROM movies WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL
