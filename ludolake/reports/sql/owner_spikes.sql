WITH steps AS (
    SELECT appid, run_date, lag(run_date) OVER timeline AS previous_run_date,
           lag(owners) OVER timeline AS owners_before, owners AS owners_after,
           bucket_rank - lag(bucket_rank) OVER timeline AS buckets_gained
    FROM snapshots JOIN owner_buckets ON owners = label
    WINDOW timeline AS (PARTITION BY appid ORDER BY run_date)
)
SELECT *,
       EXISTS (SELECT 1 FROM snapshots
               WHERE snapshots.appid = steps.appid AND discount_number = 100
                 AND snapshots.run_date BETWEEN steps.previous_run_date AND steps.run_date) AS giveaway
FROM steps WHERE buckets_gained >= 2
