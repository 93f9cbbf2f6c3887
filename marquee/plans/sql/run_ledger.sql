-- Page-by-page running counters of each ingest run.
WITH d AS (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM (SELECT DISTINCT ON (page_id) * FROM listing_pages ORDER BY page_id)),
f AS (SELECT DISTINCT ON (run_id, page) * FROM d ORDER BY run_id, page, fetched_at, page_id),
c AS (
  SELECT f.*, NOT coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY', false) AS error
  FROM f),
c2 AS (
  SELECT c.*, CASE WHEN NOT error THEN json_array_length(body, '$.results') END AS n_results,
         CASE WHEN NOT error THEN try_cast(json_extract(body, '$.total_pages') AS INTEGER) END AS total_pages
  FROM c)
SELECT run_id, page, CASE WHEN error THEN 0 ELSE n_results END::INTEGER AS results, error,
       sum(CASE WHEN error THEN 0 ELSE n_results END) OVER (PARTITION BY run_id ORDER BY page)::BIGINT AS cum_results,
       sum(error::INTEGER) OVER (PARTITION BY run_id ORDER BY page)::BIGINT AS cum_errors,
       page + 1 AS next_page, ip.status,
       CASE WHEN json_valid(ip.config_snapshot) AND json_type(ip.config_snapshot, '$.max_pages') IN ('UBIGINT', 'BIGINT')
            THEN json_extract(ip.config_snapshot, '$.max_pages')::INTEGER END AS max_pages
FROM c2 LEFT JOIN import_progress ip ON ip.id = c2.run_id
