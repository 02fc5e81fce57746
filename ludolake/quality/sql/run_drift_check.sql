WITH sizes AS (
    SELECT run_date, count(*) AS games,
           lag(run_date) OVER (ORDER BY run_date) AS previous_run_date,
           count(*) / lag(count(*)) OVER (ORDER BY run_date) AS size_ratio
    FROM snapshots GROUP BY run_date
),
mix AS (
    SELECT run_date, owners, count(*) / sum(count(*)) OVER (PARTITION BY run_date) AS share
    FROM snapshots GROUP BY run_date, owners
)
SELECT *,
       CASE WHEN previous_run_date IS NOT NULL THEN 1 - (
           SELECT coalesce(sum(least(now.share, earlier.share)), 0)
           FROM mix AS now JOIN mix AS earlier ON now.owners IS NOT DISTINCT FROM earlier.owners
           WHERE now.run_date = sizes.run_date AND earlier.run_date = sizes.previous_run_date)
       END AS owners_shift
FROM sizes
