-- Film ids each ingest run fetches from its listing pages, honouring the stop rules.
WITH d AS (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM (SELECT DISTINCT ON (page_id) * FROM listing_pages ORDER BY page_id)),
f AS (SELECT DISTINCT ON (run_id, page) * FROM d ORDER BY run_id, page, fetched_at, page_id),
c AS (
  SELECT f.*, NOT coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY', false) AS error
  FROM f),
c2 AS (
  SELECT c.*, CASE WHEN NOT error THEN json_array_length(body, '$.results') END AS n_results,
         CASE WHEN NOT error THEN try_cast(json_extract(body, '$.total_pages') AS INTEGER) END AS total_pages
  FROM c),
stops AS (
  SELECT run_id, min(page) FILTER (WHERE NOT error AND page <= 500 AND (n_results = 0 OR page >= coalesce(total_pages, 1))) AS stop_page
  FROM c2 GROUP BY run_id),
rd AS (SELECT c2.* FROM c2 JOIN stops USING (run_id) WHERE NOT error AND page <= least(coalesce(stop_page, 500), 500)),
ids AS (
  SELECT run_id, endpoint, page, i AS position, try_cast(json_extract(body, '$.results[' || i || '].id') AS BIGINT) AS api_id
  FROM rd, range(0, 10000) r(i) WHERE i < n_results)
SELECT run_id, arg_min(endpoint, (page, position)) AS endpoint, api_id,
       arg_min(page, (page, position))::INTEGER AS first_page, arg_min(position, (page, position))::INTEGER AS position
FROM ids WHERE api_id IS NOT NULL GROUP BY run_id, api_id
