-- One weighted document per film with positive revenue and a real budget.
WITH g AS (
  SELECT mg.movie_id, string_agg(DISTINCT gn.name, ' ' ORDER BY gn.name COLLATE "C") AS genres
  FROM movie_genres mg JOIN genres gn ON gn.id = mg.genre_id GROUP BY mg.movie_id),
k AS (
  SELECT movie_id, string_agg(name, ' ' ORDER BY name COLLATE "C") AS keywords
  FROM movie_keywords WHERE trim(name) <> '' GROUP BY movie_id),
f AS (
  SELECT m.id,
         array_to_string(list_filter(string_split(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(m.title, '')), '(http|www)\S+', '', 'g'), '<[^>]+>', '', 'g'), '[^\pL\pN_\s]', ' ', 'g'), '\s+', ' ', 'g')), ' '), lambda w: length(w) >= 2), ' ') AS t,
         array_to_string(list_filter(string_split(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(m.tagline, '')), '(http|www)\S+', '', 'g'), '<[^>]+>', '', 'g'), '[^\pL\pN_\s]', ' ', 'g'), '\s+', ' ', 'g')), ' '), lambda w: length(w) >= 2), ' ') AS tg,
         array_to_string(list_filter(string_split(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(m.overview, '')), '(http|www)\S+', '', 'g'), '<[^>]+>', '', 'g'), '[^\pL\pN_\s]', ' ', 'g'), '\s+', ' ', 'g')), ' '), lambda w: length(w) >= 2), ' ') AS ov,
         array_to_string(list_filter(string_split(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(translate(coalesce(g.genres, ''), '|,', '  '), '')), '(http|www)\S+', '', 'g'), '<[^>]+>', '', 'g'), '[^\pL\pN_\s]', ' ', 'g'), '\s+', ' ', 'g')), ' '), lambda w: length(w) >= 2), ' ') AS ge,
         array_to_string(list_filter(string_split(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(translate(coalesce(k.keywords, ''), '|,', '  '), '')), '(http|www)\S+', '', 'g'), '<[^>]+>', '', 'g'), '[^\pL\pN_\s]', ' ', 'g'), '\s+', ' ', 'g')), ' '), lambda w: length(w) >= 2), ' ') AS kw
  FROM movies m LEFT JOIN g ON g.movie_id = m.id LEFT JOIN k ON k.movie_id = m.id
  WHERE m.budget >= 100000 AND m.revenue > 0),
d AS (
  SELECT id, array_to_string(list_filter([t, t, tg, ov, ge, kw], lambda p: p <> ''), ' ') AS document FROM f)
SELECT id, document FROM d WHERE document <> ''
