WITH openings AS (
    SELECT appid, run_date, owners, ccu, discount FROM snapshots
    WINDOW timeline AS (PARTITION BY appid ORDER BY run_date)
    QUALIFY row_number() OVER timeline = 1
         OR owners IS DISTINCT FROM lag(owners) OVER timeline
         OR ccu IS DISTINCT FROM lag(ccu) OVER timeline
         OR discount IS DISTINCT FROM lag(discount) OVER timeline
)
SELECT appid, CAST(row_number() OVER timeline AS INTEGER) AS version, run_date AS valid_from,
       lead(run_date) OVER timeline AS valid_to, lead(run_date) OVER timeline IS NULL AS is_current,
       owners, ccu, discount
FROM openings
WINDOW timeline AS (PARTITION BY appid ORDER BY run_date)
