-- Commonest genres, production countries, languages (top 10) and keywords (top 30).
WITH g AS (SELECT gn.name AS value FROM movie_genres mg JOIN genres gn ON gn.id = mg.genre_id),
pc AS (SELECT CASE WHEN json_valid(production_countries) AND json_type(production_countries) = 'ARRAY' THEN production_countries END AS j FROM movies),
c AS (SELECT json_extract_string(j, '$[' || i || '].name') AS value FROM pc, range(0, 1000) r(i) WHERE j IS NOT NULL AND i < json_array_length(j)),
l AS (SELECT original_language AS value FROM movies),
k AS (SELECT name AS value FROM movie_keywords WHERE trim(name) <> ''),
counted AS (
  SELECT 'genre' AS kind, value, count(*) AS count, 10 AS top FROM g WHERE value IS NOT NULL GROUP BY value UNION ALL
  SELECT 'country', value, count(*), 10 FROM c WHERE value IS NOT NULL GROUP BY value UNION ALL
  SELECT 'language', value, count(*), 10 FROM l WHERE value IS NOT NULL GROUP BY value UNION ALL
  SELECT 'keyword', value, count(*), 30 FROM k WHERE value IS NOT NULL GROUP BY value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY count DESC, value COLLATE "C") AS rank FROM counted)
SELECT kind, rank::INTEGER AS rank, value, count::BIGINT AS count FROM ranked WHERE rank <= top
