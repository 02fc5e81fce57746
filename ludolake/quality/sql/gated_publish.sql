WITH judged AS (
    SELECT run_date, count(*) AS row_count,
           count(*) FILTER (appid IS NULL OR bad_discount OR bad_owners) AS bad_rows,
           bad_rows = 0 AS passed
    FROM records GROUP BY run_date
)
SELECT *,
       max(run_date) FILTER (passed) OVER so_far AS published_run_date,
       coalesce(arg_max(row_count, run_date) FILTER (passed) OVER so_far, 0) AS published_rows
FROM judged
WINDOW so_far AS (ORDER BY run_date)
