-- Each genre's share of all links; genres under 2 percent fold into one row.
WITH per AS (
  SELECT g.name AS label, count(mg.movie_id)::BIGINT AS links
  FROM genres g LEFT JOIN movie_genres mg ON mg.genre_id = g.id GROUP BY g.id, g.name),
pct AS (SELECT label, links, 100.0 * links / (SELECT sum(links) FROM per) AS pct FROM per)
SELECT label, links, pct FROM pct WHERE pct >= 2
UNION ALL
SELECT 'Otros (<2%)', coalesce(sum(links), 0)::BIGINT, coalesce(sum(pct), 0.0) FROM pct WHERE pct < 2
