-- Runs left after removing failed runs started more than seven days before 2025-07-01.
SELECT id, status, started_at FROM import_progress
WHERE NOT coalesce(status = 'failed' AND started_at < TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 7 DAY, false)
