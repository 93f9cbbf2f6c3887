-- Keywords whose films earn a higher mean ROI than films without them.
WITH films AS (SELECT id, (revenue - budget)::DOUBLE / budget AS roi FROM movies WHERE budget > 100000 AND revenue IS NOT NULL),
fk AS (SELECT DISTINCT movie_id, name AS keyword FROM movie_keywords WHERE trim(name) <> ''),
per AS (SELECT keyword, count(*)::BIGINT AS n_movies, avg(roi) AS mean_with FROM fk JOIN films ON films.id = fk.movie_id GROUP BY keyword),
g AS (SELECT count(*) AS n, sum(roi) AS s FROM films),
scored AS (
  SELECT keyword, n_movies, mean_with,
         CASE WHEN g.n <> n_movies THEN (g.s - n_movies * mean_with) / (g.n - n_movies) END AS mean_without
  FROM per, g WHERE n_movies >= 30)
SELECT row_number() OVER (ORDER BY mean_with - mean_without DESC NULLS LAST, keyword COLLATE "C")::INTEGER AS rank,
       keyword, n_movies, mean_with, mean_without, mean_with - mean_without AS delta
FROM scored ORDER BY rank LIMIT 25
