-- Processed, new, updated and failed responses per ingest run.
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
g AS (SELECT *, json_extract(body, '$.id')::BIGINT AS api_id FROM j WHERE reason IS NULL),
firsts AS (SELECT api_id, first(run_id ORDER BY fetched_at, payload_id) AS first_run FROM g GROUP BY api_id),
created AS (SELECT first_run, count(*) AS new FROM firsts WHERE api_id NOT IN (SELECT api_id FROM movies WHERE api_id IS NOT NULL) GROUP BY first_run),
per AS (SELECT run_id, count(*) FILTER (WHERE reason IS NULL) AS n_good, count(*) FILTER (WHERE reason IS NOT NULL) AS errors FROM j GROUP BY run_id)
SELECT per.run_id, n_good::BIGINT AS processed, coalesce(new, 0)::BIGINT AS new, (n_good - coalesce(new, 0))::BIGINT AS updated, errors::BIGINT AS errors
FROM per LEFT JOIN created ON per.run_id IS NOT DISTINCT FROM created.first_run
