WITH days AS (
    SELECT appid, run_date, ccu FROM snapshots WHERE ccu IS NOT NULL
)
SELECT appid, today.run_date, today.ccu,
       today.ccu - arg_max(past.ccu, past.run_date) FILTER (past.run_date < today.run_date) AS ccu_change,
       avg(past.ccu) FILTER (today.run_date - past.run_date < 7) AS mean_7d,
       CAST(count(*) FILTER (today.run_date - past.run_date < 7) AS INTEGER) AS days_7d,
       max(past.ccu) FILTER (today.run_date - past.run_date = 7) AS week_ago_ccu,
       max(past.ccu) AS peak_so_far
FROM days AS today JOIN days AS past USING (appid)
WHERE past.run_date <= today.run_date
GROUP BY appid, today.run_date, today.ccu
