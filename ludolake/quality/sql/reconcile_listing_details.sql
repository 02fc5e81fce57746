SELECT run_date, appid,
       count(*) FILTER (NOT is_detail) AS listing_records,
       count(*) FILTER (is_detail) AS detail_records,
       CASE WHEN detail_records = 0 THEN 'no_details' WHEN listing_records = 0 THEN 'not_listed'
            WHEN count(DISTINCT [owners, price]) = 1 THEN 'agrees' ELSE 'differs' END AS outcome
FROM answer_records WHERE appid IS NOT NULL
GROUP BY run_date, appid
