WITH steps AS (
    SELECT appid, run_date, lag(run_date) OVER (PARTITION BY appid ORDER BY run_date) AS previous_run_date
    FROM snapshots WHERE languages IS NOT NULL
),
supported AS (
    SELECT DISTINCT appid, run_date AS seen_on, coalesce(code, piece) AS language
    FROM (SELECT appid, run_date, unnest(pieces) AS piece FROM snapshots)
    LEFT JOIN language_codes ON piece = language_name
)
SELECT appid, run_date, language,
       CASE WHEN min(seen_on) = run_date THEN 'gained' ELSE 'lost' END AS change, previous_run_date
FROM steps JOIN supported USING (appid)
WHERE previous_run_date IS NOT NULL AND seen_on IN (run_date, previous_run_date)
GROUP BY appid, run_date, language, previous_run_date HAVING count(*) = 1
