WITH listed AS (
    SELECT run_date, appid, min(fetched_at) AS listed_at
    FROM api_records WHERE NOT is_detail AND appid <> 22490
    GROUP BY run_date, appid
)
SELECT listed.run_date, appid, listed_at, min(fetched_at) AS detailed_at,
       min(fetched_at) IS NULL AS overdue
FROM listed LEFT JOIN attempts
  ON attempts.run_date = listed.run_date AND usable_body IS NOT NULL
 AND url = 'https://catalog.example/api?request=appdetails&appid=' || appid
 AND epoch_us(fetched_at) - epoch_us(listed_at) BETWEEN 0 AND 21600000000
GROUP BY listed.run_date, appid, listed_at
