-- First production country of every film, 'Unknown' when absent or unreadable.
SELECT id,
       coalesce(CASE WHEN json_valid(production_countries) AND json_type(production_countries) = 'ARRAY'
                     THEN json_extract_string(production_countries, '$[0].name') END, 'Unknown') AS main_country
FROM movies
