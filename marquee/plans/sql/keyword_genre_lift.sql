-- Keyword-genre pairs by lift with a minimum support.
WITH pairs AS (
  SELECT DISTINCT k.movie_id, k.name AS keyword, g.name AS genre
  FROM movie_keywords k JOIN movie_genres mg ON mg.movie_id = k.movie_id JOIN genres g ON g.id = mg.genre_id
  WHERE trim(k.name) <> ''),
n AS (SELECT count(DISTINCT id) AS n FROM movies),
p AS (SELECT keyword, genre, count(DISTINCT movie_id) AS f FROM pairs GROUP BY 1, 2),
kw AS (SELECT keyword, count(DISTINCT movie_id) AS f FROM pairs GROUP BY 1),
gn AS (SELECT genre, count(DISTINCT movie_id) AS f FROM pairs GROUP BY 1),
scored AS (
  SELECT p.keyword, p.genre, p.f::DOUBLE / n.n AS support, kw.f::DOUBLE / n.n AS support_kw, gn.f::DOUBLE / n.n AS support_genre
  FROM p JOIN kw USING (keyword) JOIN gn USING (genre), n)
SELECT row_number() OVER (ORDER BY support / (support_kw * support_genre) DESC, keyword COLLATE "C", genre COLLATE "C")::INTEGER AS rank,
       keyword, genre, support, support_kw, support_genre, support / (support_kw * support_genre) AS lift
FROM scored WHERE support >= 0.002 ORDER BY rank LIMIT 25
