WITH tagged AS (
    SELECT count(DISTINCT appid) AS all_games FROM game_tags
),
holders(tag_set, appid, games) AS (
    SELECT DISTINCT CAST([] AS VARCHAR[]), appid, CAST(0 AS BIGINT) FROM game_tags
    UNION ALL
    SELECT list_append(tag_set, tag), appid, count(*) OVER (PARTITION BY tag_set, tag) AS having_all
    FROM holders JOIN game_tags USING (appid)
    WHERE len(tag_set) = 0 OR tag > tag_set[-1]
    QUALIFY having_all >= 10 AND having_all * 100 >= (SELECT all_games FROM tagged)
)
SELECT DISTINCT tag_set, CAST(len(tag_set) AS INTEGER) AS set_size, games,
       games / (SELECT all_games FROM tagged) AS support
FROM holders WHERE len(tag_set) > 0
