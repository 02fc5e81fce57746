WITH placed AS (
    SELECT run_date, genre,
           row_number() OVER (PARTITION BY run_date, genre ORDER BY ccu DESC, appid) AS position,
           appid, title, ccu
    FROM (SELECT run_date, appid, title, ccu, unnest(genres) AS genre FROM snapshots WHERE ccu IS NOT NULL)
)
SELECT placed.*, earlier.position AS previous_position
FROM placed JOIN runs USING (run_date)
LEFT JOIN placed AS earlier
  ON earlier.run_date = previous_run_date AND earlier.genre = placed.genre AND earlier.appid = placed.appid
WHERE placed.position <= 10
