SELECT tag, count(*) AS games, CAST(sum(votes) AS BIGINT) AS votes,
       CAST(coalesce(sum(ccu), 0) AS BIGINT) AS players,
       first(appid ORDER BY game_tags.votes DESC, appid) AS top_appid
FROM game_tags GROUP BY tag
