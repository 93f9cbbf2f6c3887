-- Distinct (film, keyword, genre) triples and the number of distinct keywords.
WITH kw AS (SELECT movie_id, name AS keyword FROM movie_keywords WHERE trim(name) <> '')
SELECT DISTINCT kw.movie_id, kw.keyword, g.name AS genre,
       (SELECT count(DISTINCT keyword) FROM kw)::BIGINT AS n_keywords
FROM kw JOIN movie_genres mg ON mg.movie_id = kw.movie_id JOIN genres g ON g.id = mg.genre_id
