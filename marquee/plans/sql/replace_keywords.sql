-- Keywords after ingest: the first 20 of each film's latest response carrying keywords.
WITH p0 AS (SELECT DISTINCT ON (payload_id) * FROM movie_payloads ORDER BY payload_id),
p AS (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), body IS NULL AS no_body FROM p0),
j AS (
  SELECT p.*,
    CASE WHEN no_body THEN 'no_body'
         WHEN coalesce(json_type(body), '') <> 'OBJECT' THEN 'bad_json'
         WHEN coalesce(json_type(body, '$.id'), 'NULL') NOT IN ('UBIGINT', 'BIGINT') THEN 'no_id'
         WHEN json_type(body, '$.title') = 'NULL' THEN 'null_title'
         WHEN length(json_extract_string(body, '$.title')) > 500 OR length(json_extract_string(body, '$.original_title')) > 500
           OR length(json_extract_string(body, '$.poster_path')) > 500 OR length(json_extract_string(body, '$.backdrop_path')) > 500
           OR length(json_extract_string(body, '$.tagline')) > 1000 OR length(json_extract_string(body, '$.status')) > 100
           OR length(json_extract_string(body, '$.original_language')) > 10 THEN 'too_long'
    END AS reason
  FROM p),
g AS (SELECT json_extract(body, '$.id')::BIGINT AS api_id, fetched_at, payload_id, body FROM j
      WHERE reason IS NULL AND json_type(body, '$.keywords') = 'OBJECT'),
latest AS (SELECT api_id, arg_max(body, (fetched_at, payload_id)) AS body FROM g GROUP BY api_id),
fresh AS (
  SELECT api_id, json_extract(body, '$.keywords.keywords[' || i || '].id')::BIGINT AS keyword_id,
         json_extract_string(body, '$.keywords.keywords[' || i || '].name') AS name
  FROM latest, range(0, 20) r(i)
  WHERE i < coalesce(json_array_length(body, '$.keywords.keywords'), 0))
SELECT m.api_id, k.keyword_id, k.name FROM movie_keywords k JOIN movies m ON m.id = k.movie_id
WHERE m.api_id NOT IN (SELECT api_id FROM latest)
UNION ALL
SELECT api_id, keyword_id, name FROM fresh
