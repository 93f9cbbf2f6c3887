-- NULLs and zeros-meaning-unknown per movies column, worst first.
WITH c AS (
  SELECT unnest(['id','api_id','title','original_title','overview','tagline','release_date','runtime','budget',
                 'revenue','popularity','vote_average','vote_count','poster_path','backdrop_path','adult','status',
                 'original_language','production_companies','production_countries','spoken_languages','created_at','updated_at']) AS column_name),
counts AS (
  SELECT column_name,
    CASE column_name
      WHEN 'id' THEN (SELECT count(*) FILTER (WHERE id IS NULL) FROM movies)
      WHEN 'api_id' THEN (SELECT count(*) FILTER (WHERE api_id IS NULL) FROM movies)
      WHEN 'title' THEN (SELECT count(*) FILTER (WHERE title IS NULL) FROM movies)
      WHEN 'original_title' THEN (SELECT count(*) FILTER (WHERE original_title IS NULL) FROM movies)
      WHEN 'overview' THEN (SELECT count(*) FILTER (WHERE overview IS NULL) FROM movies)
      WHEN 'tagline' THEN (SELECT count(*) FILTER (WHERE tagline IS NULL) FROM movies)
      WHEN 'release_date' THEN (SELECT count(*) FILTER (WHERE release_date IS NULL) FROM movies)
      WHEN 'runtime' THEN (SELECT count(*) FILTER (WHERE runtime IS NULL) FROM movies)
      WHEN 'budget' THEN (SELECT count(*) FILTER (WHERE budget IS NULL) FROM movies)
      WHEN 'revenue' THEN (SELECT count(*) FILTER (WHERE revenue IS NULL) FROM movies)
      WHEN 'popularity' THEN (SELECT count(*) FILTER (WHERE popularity IS NULL) FROM movies)
      WHEN 'vote_average' THEN (SELECT count(*) FILTER (WHERE vote_average IS NULL) FROM movies)
      WHEN 'vote_count' THEN (SELECT count(*) FILTER (WHERE vote_count IS NULL) FROM movies)
      WHEN 'poster_path' THEN (SELECT count(*) FILTER (WHERE poster_path IS NULL) FROM movies)
      WHEN 'backdrop_path' THEN (SELECT count(*) FILTER (WHERE backdrop_path IS NULL) FROM movies)
      WHEN 'adult' THEN (SELECT count(*) FILTER (WHERE adult IS NULL) FROM movies)
      WHEN 'status' THEN (SELECT count(*) FILTER (WHERE status IS NULL) FROM movies)
      WHEN 'original_language' THEN (SELECT count(*) FILTER (WHERE original_language IS NULL) FROM movies)
      WHEN 'production_companies' THEN (SELECT count(*) FILTER (WHERE production_companies IS NULL) FROM movies)
      WHEN 'production_countries' THEN (SELECT count(*) FILTER (WHERE production_countries IS NULL) FROM movies)
      WHEN 'spoken_languages' THEN (SELECT count(*) FILTER (WHERE spoken_languages IS NULL) FROM movies)
      WHEN 'created_at' THEN (SELECT count(*) FILTER (WHERE created_at IS NULL) FROM movies)
      WHEN 'updated_at' THEN (SELECT count(*) FILTER (WHERE updated_at IS NULL) FROM movies)
    END::BIGINT AS null_count,
    CASE column_name
      WHEN 'runtime' THEN (SELECT count(*) FILTER (WHERE runtime = 0) FROM movies)
      WHEN 'budget' THEN (SELECT count(*) FILTER (WHERE budget = 0) FROM movies)
      WHEN 'revenue' THEN (SELECT count(*) FILTER (WHERE revenue = 0) FROM movies)
      WHEN 'popularity' THEN (SELECT count(*) FILTER (WHERE popularity = 0) FROM movies)
      WHEN 'vote_average' THEN (SELECT count(*) FILTER (WHERE vote_average = 0) FROM movies)
      WHEN 'vote_count' THEN (SELECT count(*) FILTER (WHERE vote_count = 0) FROM movies)
      ELSE 0 END::BIGINT AS zero_count
  FROM c)
SELECT column_name, null_count, zero_count, null_count + zero_count AS missing_count,
       100.0 * (null_count + zero_count) / (SELECT count(*) FROM movies) AS missing_pct,
       row_number() OVER (ORDER BY null_count + zero_count DESC, column_name COLLATE "C")::INTEGER AS rank
FROM counts
