-- Every release year's films, in all and per genre, in six orders and in pages of twenty.
WITH films AS (
    SELECT id, CAST(year(release_date) AS INTEGER) AS release_year, popularity, revenue, vote_average, vote_count, release_date, title
    FROM movies WHERE release_date IS NOT NULL),
linked AS (
    SELECT DISTINCT l.movie_id AS id, g.api_id FROM movie_genres l JOIN genres g ON g.id = l.genre_id WHERE g.api_id IS NOT NULL),
lists AS (
    SELECT *, CAST(NULL AS BIGINT) AS genre_api_id FROM films
    UNION ALL
    SELECT films.*, api_id FROM films JOIN linked ON films.id = linked.id),
placed AS (
    SELECT *, 'popularity.desc' AS sort_by, row_number() OVER (PARTITION BY release_year, genre_api_id ORDER BY popularity DESC NULLS LAST, id) AS place FROM lists
    UNION ALL
    SELECT *, 'revenue.desc' AS sort_by, row_number() OVER (PARTITION BY release_year, genre_api_id ORDER BY revenue DESC NULLS LAST, id) AS place FROM lists
    UNION ALL
    SELECT *, 'vote_average.desc' AS sort_by, row_number() OVER (PARTITION BY release_year, genre_api_id ORDER BY vote_average DESC NULLS LAST, id) AS place FROM lists
    UNION ALL
    SELECT *, 'vote_count.desc' AS sort_by, row_number() OVER (PARTITION BY release_year, genre_api_id ORDER BY vote_count DESC NULLS LAST, id) AS place FROM lists
    UNION ALL
    SELECT *, 'release_date.desc' AS sort_by, row_number() OVER (PARTITION BY release_year, genre_api_id ORDER BY release_date DESC NULLS LAST, id) AS place FROM lists
    UNION ALL
    SELECT *, 'title.asc' AS sort_by, row_number() OVER (PARTITION BY release_year, genre_api_id ORDER BY title ASC NULLS LAST, id) AS place FROM lists)
SELECT release_year, genre_api_id, sort_by, CAST(ceil(place / 20.0) AS INTEGER) AS page, CAST(place AS INTEGER) AS position, id AS movie_id
FROM placed
