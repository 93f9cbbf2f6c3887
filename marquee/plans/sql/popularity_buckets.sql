-- Counts of films in popularity ranges of width 100 up to 700.
SELECT (floor(popularity / 100) * 100)::INTEGER || ' - ' || ((floor(popularity / 100) * 100)::INTEGER + 99) AS bucket,
       (floor(popularity / 100) * 100)::INTEGER AS lower, count(*)::BIGINT AS count
FROM movies WHERE popularity IS NOT NULL AND popularity <= 700
GROUP BY 1, 2
