SELECT run_date, main_genre, owners, on_sale, count(*) AS games,
       CAST(coalesce(sum(ccu), 0) AS BIGINT) AS players, avg(price_number) AS mean_price
FROM (SELECT run_date, ccu, price_number,
             coalesce(nullif(trim(split_part(genre, ',', 1), ' '), ''), 'unknown') AS main_genre,
             coalesce(label, 'unknown') AS owners,
             coalesce(discount_number > 0 AND discount_number <= 100, false) AS on_sale
      FROM snapshots LEFT JOIN owner_buckets ON snapshots.owners = label)
GROUP BY run_date, CUBE (main_genre, owners, on_sale)
