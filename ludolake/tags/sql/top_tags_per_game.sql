SELECT appid, CAST(row_number() OVER (PARTITION BY appid ORDER BY votes DESC, tag) AS INTEGER) AS position,
       tag, votes, votes / nullif(sum(votes) OVER (PARTITION BY appid), 0) AS vote_share
FROM game_tags
QUALIFY position <= 10
