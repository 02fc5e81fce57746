WITH missing AS (
    SELECT known.appid, runs.*,
           run_no - row_number() OVER (PARTITION BY known.appid ORDER BY runs.run_date) AS stretch
    FROM (SELECT appid, min(run_date) AS first_run FROM snapshots GROUP BY appid) AS known
    JOIN runs ON runs.run_date > first_run
    ANTI JOIN snapshots ON snapshots.appid = known.appid AND snapshots.run_date = runs.run_date
)
SELECT appid, min(run_date) AS first_missing, max(run_date) AS last_missing, count(*) AS missed_runs,
       last(next_run_date ORDER BY run_date) AS returned_on
FROM missing GROUP BY appid, stretch
