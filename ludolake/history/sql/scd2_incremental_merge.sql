WITH numbered AS (
    SELECT appid, run_date, next_run_date, title, publisher, owners, list_price,
           run_no - row_number() OVER (
               PARTITION BY appid, title, publisher, owners, list_price ORDER BY run_date) AS stretch
    FROM snapshots JOIN runs USING (run_date)
),
versions AS (
    SELECT appid, min(run_date) AS valid_from, last(next_run_date ORDER BY run_date) AS valid_to,
           title, publisher, owners, list_price
    FROM numbered GROUP BY appid, title, publisher, owners, list_price, stretch
)
SELECT appid, valid_from, valid_to,
       CASE WHEN EXISTS (SELECT 1 FROM snapshots
                         WHERE snapshots.appid = versions.appid AND run_date = valid_to) THEN 'changed'
            WHEN valid_to IS NOT NULL THEN 'absent' END AS end_reason,
       title, publisher, owners, list_price
FROM versions
