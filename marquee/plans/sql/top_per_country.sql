-- Best three films by ROI per main country within the global top fifty.
WITH films AS (
  SELECT id, title, year(release_date)::INTEGER AS release_year, budget, revenue,
         (revenue - budget)::DOUBLE / budget AS roi,
         CASE WHEN json_valid(production_countries) AND json_type(production_countries) = 'ARRAY'
              THEN json_extract_string(production_countries, '$[0].name') END AS country
  FROM movies WHERE budget > 100000 AND revenue > 0),
pool AS (SELECT * FROM films WHERE country IS NOT NULL ORDER BY roi DESC, id LIMIT 50),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY roi DESC, id)::INTEGER AS rank_in_country FROM pool)
SELECT country, rank_in_country, id, title, release_year, budget, revenue, roi FROM ranked WHERE rank_in_country <= 3
