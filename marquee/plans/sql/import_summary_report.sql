-- Ingest runs by status with success rate and catalogue table sizes.
SELECT count(*)::BIGINT AS total_imports, count(*) FILTER (WHERE status = 'completed')::BIGINT AS completed,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed, count(*) FILTER (WHERE status = 'running')::BIGINT AS running,
       count(*) FILTER (WHERE status = 'paused')::BIGINT AS paused,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE status = 'completed') / count(*) ELSE 0.0 END AS success_rate,
       (SELECT count(*) FROM movies)::BIGINT AS total_movies, (SELECT count(*) FROM genres)::BIGINT AS total_genres,
       (SELECT count(*) FROM credits)::BIGINT AS total_credits, (SELECT count(*) FROM movie_keywords)::BIGINT AS total_keywords
FROM import_progress
