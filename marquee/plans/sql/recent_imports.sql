-- The ten most recently started ingest runs with their progress text.
SELECT row_number() OVER (ORDER BY started_at DESC NULLS LAST, id DESC)::INTEGER AS rank, id, import_type, status,
       current_page || '/' || coalesce(total_pages::VARCHAR, 'None') AS progress, movies_processed, started_at, completed_at
FROM import_progress ORDER BY started_at DESC NULLS LAST, id DESC LIMIT 10
