SELECT appid, coalesce(code, piece) AS language, CAST(min(place) AS INTEGER) AS position,
       CAST(count(*) AS INTEGER) AS mentions,
       bool_or(coalesce(code, piece) IN (SELECT code FROM language_codes)) AS known,
       list_sort(list(DISTINCT piece)) AS source_names
FROM (SELECT appid, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM games)
LEFT JOIN language_codes ON piece = language_name
GROUP BY appid, language
