WITH arrivals AS (
    SELECT run_date,
           CAST(greatest(CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) - run_date, 0) AS INTEGER)
               AS days_late
    FROM fetches
)
SELECT DISTINCT run_date, days_late, count(*) OVER (PARTITION BY run_date, days_late) AS records,
       cume_dist() OVER (PARTITION BY run_date ORDER BY days_late) AS share_arrived
FROM arrivals
