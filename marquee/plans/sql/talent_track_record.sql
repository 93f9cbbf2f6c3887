WITH people AS (SELECT DISTINCT movie_id, person_id FROM credits),
dated AS (SELECT id, release_date, CASE WHEN budget >= 100000 THEN (revenue - budget) / budget END AS roi
          FROM movies WHERE release_date IS NOT NULL),
related AS (SELECT DISTINCT f.id, e.id AS other, e.roi
            FROM dated f JOIN people p ON p.movie_id = f.id JOIN people q ON q.person_id = p.person_id
            JOIN dated e ON e.id = q.movie_id AND e.release_date < f.release_date)
SELECT d.id AS movie_id,
       (SELECT count(*) FROM people p WHERE p.movie_id = d.id) AS n_people,
       count(r.other) AS n_earlier, count(r.roi) AS n_earlier_roi, avg(r.roi) AS mean_roi
FROM dated d LEFT JOIN related r ON r.id = d.id
GROUP BY d.id
