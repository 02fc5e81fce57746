WITH credits AS (
    SELECT DISTINCT nullif(lower(trim(developer, ' ')), '') AS one,
                    nullif(lower(trim(publisher, ' ')), '') AS other
    FROM game_records
),
links AS (
    SELECT one, other FROM credits UNION SELECT other, one FROM credits
),
reached(studio, family) AS (
    SELECT one, one FROM links WHERE one IS NOT NULL
    UNION
    SELECT other, family FROM reached JOIN links ON one = studio WHERE other > family
)
SELECT studio, min(family) AS family, count(*) OVER (PARTITION BY min(family)) AS family_size
FROM reached GROUP BY studio
