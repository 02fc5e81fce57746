SELECT appid, sale_days, regular_days, mean_discount, sale_ccu, regular_ccu,
       sale_ccu / nullif(regular_ccu, 0) AS uplift
FROM (SELECT appid, count(*) AS sale_days, avg(discount_number) AS mean_discount, avg(ccu) AS sale_ccu
      FROM snapshots WHERE ccu IS NOT NULL AND discount_number > 0 AND discount_number <= 100
      GROUP BY appid)
JOIN (SELECT appid, count(*) AS regular_days, avg(ccu) AS regular_ccu
      FROM snapshots WHERE ccu IS NOT NULL AND discount_number = 0
      GROUP BY appid) USING (appid)
