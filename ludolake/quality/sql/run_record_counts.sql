WITH numbered AS (
    SELECT run_date, url, is_detail,
           response_id IN (SELECT response_id FROM answers) AS is_answer,
           row_number() OVER (PARTITION BY run_date, url ORDER BY fetched_at, response_id) AS attempt,
           (SELECT count(*) FROM answer_records WHERE answer_records.response_id = attempts.response_id)
               AS found
    FROM attempts
)
SELECT run_date, CASE WHEN is_detail THEN 'details' ELSE 'listing' END AS source,
       count(*) AS attempts, count(DISTINCT url) AS requests,
       count(*) FILTER (is_answer) AS answered,
       count(*) FILTER (is_answer AND attempt > 1) AS retried,
       CAST(sum(found) AS BIGINT) AS records
FROM numbered GROUP BY run_date, source
