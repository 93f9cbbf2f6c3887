-- One typed catalogue row per good detail response, with insert defaults and its key set.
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
  FROM p)
SELECT payload_id,
       json_extract(body, '$.id')::BIGINT AS api_id,
       CASE WHEN json_exists(body, '$.title') THEN json_extract_string(body, '$.title') ELSE '' END AS title,
       CASE WHEN json_exists(body, '$.original_title') THEN json_extract_string(body, '$.original_title') ELSE '' END AS original_title,
       CASE WHEN json_exists(body, '$.overview') THEN json_extract_string(body, '$.overview') ELSE '' END AS overview,
       CASE WHEN json_exists(body, '$.tagline') THEN json_extract_string(body, '$.tagline') ELSE '' END AS tagline,
       CASE WHEN regexp_full_match(json_extract_string(body, '$.release_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(json_extract_string(body, '$.release_date'), '%Y-%m-%d') END AS release_date,
       CASE WHEN json_type(body, '$.runtime') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(body, '$.runtime') AS INTEGER) END AS runtime,
       CASE WHEN json_type(body, '$.budget') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(body, '$.budget') AS BIGINT) END AS budget,
       CASE WHEN json_type(body, '$.revenue') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(body, '$.revenue') AS BIGINT) END AS revenue,
       CASE WHEN json_type(body, '$.popularity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try_cast(json_extract(body, '$.popularity') AS DOUBLE) END AS popularity,
       CASE WHEN json_type(body, '$.vote_average') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try_cast(json_extract(body, '$.vote_average') AS DOUBLE) END AS vote_average,
       CASE WHEN json_type(body, '$.vote_count') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(body, '$.vote_count') AS INTEGER) END AS vote_count,
       CASE WHEN NOT json_exists(body, '$.adult') THEN false WHEN json_type(body, '$.adult') = 'BOOLEAN' THEN json_extract(body, '$.adult')::BOOLEAN END AS adult,
       json_extract_string(body, '$.status') AS status,
       json_extract_string(body, '$.original_language') AS original_language,
       CASE WHEN json_type(body, '$.genres') = 'ARRAY' THEN list_transform(json_extract(body, '$.genres[*]'), lambda x: try_cast(json_extract(x, '$.id') AS BIGINT)) ELSE []::BIGINT[] END AS genre_ids,
       CASE WHEN json_type(body, '$.production_countries') = 'ARRAY' THEN list_transform(json_extract(body, '$.production_countries[*]'), lambda x: json_extract_string(x, '$.iso_3166_1')) ELSE []::VARCHAR[] END AS country_codes,
       CASE WHEN json_type(body, '$.spoken_languages') = 'ARRAY' THEN list_transform(json_extract(body, '$.spoken_languages[*]'), lambda x: json_extract_string(x, '$.iso_639_1')) ELSE []::VARCHAR[] END AS language_codes,
       CASE WHEN json_type(body, '$.production_companies') = 'ARRAY' THEN list_transform(json_extract(body, '$.production_companies[*]'), lambda x: try_cast(json_extract(x, '$.id') AS BIGINT)) ELSE []::BIGINT[] END AS company_ids,
       list_sort(json_keys(body)) AS present
FROM j WHERE reason IS NULL
