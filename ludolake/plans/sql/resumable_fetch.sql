WITH made AS (
    SELECT * FROM attempts
    QUALIFY count(usable_body) OVER (PARTITION BY run_date, url ORDER BY fetched_at, response_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
),
requests AS (
    SELECT run_date, url,
           CAST(1 + (row_number() OVER (PARTITION BY run_date ORDER BY url) - 1)
                    // ((count(*) OVER (PARTITION BY run_date) + 2) // 3) AS INTEGER) AS wave,
           max(response_id) FILTER (usable_body IS NOT NULL) AS response_id,
           CAST(count(*) FILTER (status = 429) AS INTEGER) AS throttled
    FROM made GROUP BY run_date, url
),
landed AS (
    SELECT *, (SELECT count(*) FROM record_texts t WHERE t.response_id = requests.response_id) AS records
    FROM requests
)
SELECT *, CAST(sum(records) OVER (PARTITION BY run_date ORDER BY wave) AS BIGINT) AS records_so_far,
       dense_rank() OVER (ORDER BY run_date, wave) = least(2, count(*) OVER ()) AS resent
FROM landed
