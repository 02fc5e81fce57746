WITH marked AS (
    SELECT appid, run_date, discount_number, price_number,
           coalesce(discount_number > 0 AND discount_number <= 100, false) AS on_sale,
           max(run_date) OVER (PARTITION BY appid) AS newest,
           row_number() OVER (PARTITION BY appid ORDER BY run_date) AS place
    FROM snapshots
)
SELECT appid, min(run_date) AS start_date, max(run_date) AS end_date, count(*) AS records,
       max(discount_number) AS max_discount, min(price_number) AS min_price,
       max(run_date) = max(newest) AS ongoing
FROM (SELECT *, place - row_number() OVER (PARTITION BY appid ORDER BY run_date) AS stretch
      FROM marked WHERE on_sale)
GROUP BY appid, stretch
