SELECT genre, count(*) AS games, count(*) FILTER (cents = 0) / count(*) AS free_share,
       quantile_cont(cents, 0.25) FILTER (cents > 0) AS p25,
       quantile_cont(cents, 0.5) FILTER (cents > 0) AS p50,
       quantile_cont(cents, 0.75) FILTER (cents > 0) AS p75
FROM (SELECT unnest(genres) AS genre, list_price_number AS cents FROM games WHERE list_price_number >= 0)
GROUP BY genre
