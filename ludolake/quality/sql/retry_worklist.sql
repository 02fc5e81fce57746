SELECT run_date, url, count(*) OVER request AS attempts,
       min(fetched_at) OVER request AS first_attempt_at,
       fetched_at AS last_attempt_at, status AS last_status, error AS last_error,
       CASE WHEN status IS NULL THEN 'connection' WHEN status = 429 THEN 'throttled'
            WHEN status = 200 THEN 'bad_body' ELSE 'http_error' END AS cause
FROM attempts ANTI JOIN answers USING (run_date, url)
WINDOW request AS (PARTITION BY run_date, url)
QUALIFY row_number() OVER (PARTITION BY run_date, url ORDER BY fetched_at DESC, response_id DESC) = 1
