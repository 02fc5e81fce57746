SELECT record_id, appid, fetched_at,
       lag(price_number) OVER (PARTITION BY appid ORDER BY fetched_at, record_id) AS old_price,
       price_number AS new_price, price_number = 0 AS giveaway
FROM fetches WHERE appid IS NOT NULL AND price_number IS NOT NULL
QUALIFY new_price < old_price
