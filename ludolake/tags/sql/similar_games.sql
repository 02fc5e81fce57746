WITH compared AS (
    SELECT appid, tag, count(*) OVER (PARTITION BY appid) AS size FROM game_tags QUALIFY size >= 10
)
SELECT a.appid AS appid_a, b.appid AS appid_b, CAST(count(*) AS INTEGER) AS shared_tags,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM compared AS a JOIN compared AS b ON a.tag = b.tag AND a.appid < b.appid
GROUP BY a.appid, b.appid, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
