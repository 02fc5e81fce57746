WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, url ORDER BY fetched_at, response_id) AS k
    FROM attempts
),
made AS (
    SELECT run_date, url,
           coalesce(min(k) FILTER (k <= 3 AND usable_body IS NOT NULL), 3) AS k
    FROM numbered GROUP BY run_date, url
)
SELECT run_date, url, CAST(k AS INTEGER) AS attempts, usable_body IS NOT NULL AS answered,
       response_id, status,
       (SELECT count(*) FROM record_texts t WHERE t.response_id = numbered.response_id) AS records
FROM made LEFT JOIN numbered USING (run_date, url, k)
