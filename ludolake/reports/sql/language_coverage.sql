SELECT coalesce(code, piece) AS language, count(DISTINCT appid) AS games,
       count(DISTINCT appid) / (SELECT count(*) FROM games) AS share
FROM (SELECT appid, unnest(pieces) AS piece FROM games)
LEFT JOIN language_codes ON piece = language_name
GROUP BY language
