WITH centred AS (
    SELECT appid, run_date, ccu, median(CAST(ccu AS DOUBLE)) OVER (PARTITION BY appid) AS median_ccu
    FROM snapshots WHERE ccu IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY appid) >= 7
),
spreads AS (
    SELECT *, median(abs(ccu - median_ccu)) OVER (PARTITION BY appid) AS spread FROM centred
)
SELECT *, (ccu - median_ccu) / greatest(spread, 1) AS score FROM spreads WHERE abs(score) >= 6
