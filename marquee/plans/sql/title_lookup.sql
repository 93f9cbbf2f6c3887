-- Films titled 'the' ignoring case, else films whose title contains it.
WITH c AS (SELECT id, title, release_date, lower(title) = 'the' AS exact FROM movies WHERE contains(lower(title), 'the'))
SELECT id, title, release_date FROM c WHERE exact OR NOT (SELECT coalesce(bool_or(exact), false) FROM c)
