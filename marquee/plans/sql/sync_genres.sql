-- Genres after replaying the landed genre lists.
WITH f AS (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM (SELECT DISTINCT ON (fetch_id) * FROM genre_feed ORDER BY fetch_id)),
ok AS (SELECT * FROM f WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.genres') = 'ARRAY'),
e AS (
  SELECT fetched_at, fetch_id, i, try_cast(json_extract(body, '$.genres[' || i || '].id') AS BIGINT) AS api_id,
         json_extract_string(body, '$.genres[' || i || '].name') AS name
  FROM ok, range(0, 10000) r(i) WHERE i < json_array_length(body, '$.genres')),
last AS (SELECT api_id, arg_max(name, (fetched_at, fetch_id, i)) AS name FROM e WHERE api_id IS NOT NULL AND name IS NOT NULL GROUP BY api_id)
SELECT coalesce(g.api_id, l.api_id) AS api_id, coalesce(l.name, g.name) AS name, g.id IS NULL AS is_new
FROM genres g FULL OUTER JOIN last l ON l.api_id = g.api_id
