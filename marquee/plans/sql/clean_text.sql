-- Every film's synopsis: lower case, no links, tags or punctuation, single spaces, no one-letter words.
SELECT id,
       array_to_string(list_filter(string_split(trim(
         regexp_replace(
           regexp_replace(
             regexp_replace(
               regexp_replace(lower(coalesce(overview, '')), '(http|www)\S+', '', 'g'),
               '<[^>]+>', '', 'g'),
             '[^\pL\pN_\s]', ' ', 'g'),
           '\s+', ' ', 'g')), ' '), lambda w: length(w) >= 2), ' ') AS clean
FROM movies
