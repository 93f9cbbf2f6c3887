-- Budgets, revenues and runtimes, unknown ones filled with the median of comparable films.
WITH films AS (
    SELECT id, coalesce(CASE WHEN json_valid(production_countries) AND json_type(production_countries) = 'ARRAY'
                             THEN json_extract_string(production_countries, '$[0].name') END, 'Unknown') AS country,
           floor(year(release_date) / 10) AS decade, budget, revenue, runtime
    FROM movies),
named AS (
    SELECT id, country, decade, 'budget' AS column_name, CAST(budget AS DOUBLE) AS value FROM films
    UNION ALL SELECT id, country, decade, 'revenue', revenue FROM films
    UNION ALL SELECT id, country, decade, 'runtime', runtime FROM films),
near AS (SELECT column_name, country, decade, median(value) AS m FROM named WHERE value > 0 AND decade IS NOT NULL
         GROUP BY ALL HAVING count(*) >= 10),
land AS (SELECT column_name, country, median(value) AS m FROM named WHERE value > 0 GROUP BY ALL HAVING count(*) >= 10),
whole AS (SELECT column_name, median(value) AS m FROM named WHERE value > 0 GROUP BY ALL)
SELECT n.id, n.column_name, CASE WHEN n.value > 0 THEN n.value ELSE coalesce(near.m, land.m, whole.m) END AS value,
       CASE WHEN n.value > 0 THEN 'known' WHEN near.m IS NOT NULL THEN 'country_decade' WHEN land.m IS NOT NULL THEN 'country'
            WHEN whole.m IS NOT NULL THEN 'all' ELSE 'none' END AS source
FROM named n
LEFT JOIN near ON near.column_name = n.column_name AND near.country = n.country AND near.decade = n.decade
LEFT JOIN land ON land.column_name = n.column_name AND land.country = n.country
LEFT JOIN whole ON whole.column_name = n.column_name
