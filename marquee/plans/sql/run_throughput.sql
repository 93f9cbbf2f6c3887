-- Progress percentage, pages per hour and finish estimate of every run at 2025-07-01.
WITH r AS (
  SELECT id, status, current_page, total_pages,
         current_page / (CASE WHEN coalesce(total_pages, 0) = 0 THEN 1 ELSE total_pages END)::DOUBLE * 100.0 AS percent_done,
         CASE WHEN started_at IS NOT NULL THEN
           (epoch_us(coalesce(completed_at, TIMESTAMP '2025-07-01 00:00:00')) - epoch_us(started_at)) / 3.6e9 END AS elapsed_hours
  FROM import_progress),
r2 AS (SELECT *, CASE WHEN elapsed_hours > 0 THEN (current_page - 1) / elapsed_hours ELSE 0.0 END AS pages_per_hour FROM r)
SELECT id, status, percent_done, elapsed_hours, pages_per_hour,
       CASE WHEN status = 'running' AND pages_per_hour > 0 AND total_pages IS NOT NULL
            THEN TIMESTAMP '2025-07-01 00:00:00' + to_microseconds(round((total_pages - current_page) / pages_per_hour * 3.6e9)::BIGINT) END AS finish_estimate
FROM r2
