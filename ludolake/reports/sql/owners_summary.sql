SELECT label AS owners,
       CAST(replace(split_part(label, ' .. ', 1), ',', '') AS BIGINT) AS owners_low,
       CAST(replace(split_part(label, ' .. ', 2), ',', '') AS BIGINT) AS owners_high,
       count(appid) AS games,
       avg(discount_number) FILTER (discount_number BETWEEN 0 AND 100) AS mean_discount,
       count(*) FILTER (discount_number > 0 AND discount_number <= 100) AS discounted_games
FROM owner_buckets FULL JOIN games ON games.owners = label
GROUP BY label
