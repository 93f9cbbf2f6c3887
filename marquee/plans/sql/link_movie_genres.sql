-- Genre links after applying the good responses' known genre ids.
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
g AS (SELECT body FROM j WHERE reason IS NULL AND json_type(body, '$.genres') = 'ARRAY'),
listed AS (SELECT json_extract(body, '$.id')::BIGINT AS api_id, unnest(json_extract(body, '$.genres[*].id')) AS gid FROM g),
links AS (
  SELECT m.api_id, gn.id AS genre_id, gn.api_id AS genre_api_id
  FROM movie_genres mg JOIN movies m ON m.id = mg.movie_id JOIN genres gn ON gn.id = mg.genre_id
  UNION
  SELECT l.api_id, gn.id, gn.api_id FROM listed l JOIN genres gn ON gn.api_id = try_cast(l.gid AS BIGINT))
SELECT DISTINCT api_id, genre_id, genre_api_id FROM links
