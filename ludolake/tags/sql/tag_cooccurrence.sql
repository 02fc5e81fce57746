WITH uses AS (
    SELECT appid, tag, count(*) OVER (PARTITION BY tag) AS tag_games FROM game_tags
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS games,
       count(*) / (a.tag_games + b.tag_games - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT appid) FROM game_tags) / (a.tag_games * b.tag_games) AS lift
FROM uses AS a JOIN uses AS b ON a.appid = b.appid AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.tag_games, b.tag_games
