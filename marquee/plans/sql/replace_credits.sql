-- Credits after ingest: the first 20 cast and 10 crew of each film's latest response carrying credits.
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
      WHERE reason IS NULL AND json_type(body, '$.credits') = 'OBJECT'),
latest AS (SELECT api_id, arg_max(body, (fetched_at, payload_id)) AS body FROM g GROUP BY api_id),
cast_rows AS (
  SELECT api_id, 'cast' AS credit_type, json_extract(body, '$.credits.cast[' || i || '].id')::BIGINT AS person_id,
         json_extract_string(body, '$.credits.cast[' || i || '].name') AS name,
         json_extract_string(body, '$.credits.cast[' || i || '].character') AS character,
         NULL::VARCHAR AS job, NULL::VARCHAR AS department, i::INTEGER AS "order"
  FROM latest, range(0, 20) r(i) WHERE i < coalesce(json_array_length(body, '$.credits.cast'), 0)),
crew_rows AS (
  SELECT api_id, 'crew', json_extract(body, '$.credits.crew[' || i || '].id')::BIGINT,
         json_extract_string(body, '$.credits.crew[' || i || '].name'), NULL::VARCHAR,
         json_extract_string(body, '$.credits.crew[' || i || '].job'),
         json_extract_string(body, '$.credits.crew[' || i || '].department'), NULL::INTEGER
  FROM latest, range(0, 10) r(i) WHERE i < coalesce(json_array_length(body, '$.credits.crew'), 0))
SELECT m.api_id, c.credit_type, c.person_id, c.name, c.character, c.job, c.department, c."order"
FROM credits c JOIN movies m ON m.id = c.movie_id WHERE m.api_id NOT IN (SELECT api_id FROM latest)
UNION ALL SELECT * FROM cast_rows
UNION ALL SELECT * FROM crew_rows
