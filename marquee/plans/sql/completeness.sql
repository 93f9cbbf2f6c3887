-- Share of films with usable financial data, and of money-bearing films with a vector.
SELECT 'financial' AS rule,
       count(*) FILTER (WHERE coalesce(revenue <> 0, true) AND coalesce(budget <> 0, true)
                          AND coalesce(runtime <> 0, true) AND release_date IS NOT NULL)::BIGINT AS matching,
       count(*)::BIGINT AS total,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE coalesce(revenue <> 0, true) AND coalesce(budget <> 0, true)
                          AND coalesce(runtime <> 0, true) AND release_date IS NOT NULL) / count(*) END::DOUBLE AS pct
FROM movies
UNION ALL
SELECT 'vector', count(*) FILTER (WHERE id IN (SELECT movie_id FROM overview_vectors WHERE embedding IS NOT NULL))::BIGINT,
       count(*)::BIGINT,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE id IN (SELECT movie_id FROM overview_vectors WHERE embedding IS NOT NULL)) / count(*) END::DOUBLE
FROM movies WHERE budget > 0 AND revenue > 0
