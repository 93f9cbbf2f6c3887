-- Date parts, log money, budget per minute, weighted rating and status flags.
SELECT id, year(release_date)::INTEGER AS release_year, month(release_date)::INTEGER AS release_month,
       quarter(release_date)::INTEGER AS release_quarter, (floor(year(release_date) / 10) * 10)::INTEGER AS release_decade,
       ln(1 + budget::DOUBLE) AS budget_log, ln(1 + revenue::DOUBLE) AS revenue_log,
       ln(1 + vote_count::DOUBLE) AS vote_confidence,
       CASE WHEN runtime > 0 THEN budget::DOUBLE / runtime ELSE 0.0 END AS budget_per_minute,
       vote_average * ln(1 + vote_count::DOUBLE) AS rating_popularity_score,
       CASE WHEN status = 'Released' THEN 1 ELSE 0 END AS status_released,
       CASE WHEN status = 'Post Production' THEN 1 ELSE 0 END AS status_post_production,
       CASE WHEN adult THEN 1 ELSE 0 END AS is_adult
FROM movies WHERE budget >= 100000 AND revenue IS NOT NULL AND release_date IS NOT NULL
