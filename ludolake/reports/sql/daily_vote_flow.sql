WITH steps AS (
    SELECT appid, run_date,
           CAST(run_date - lag(run_date) OVER game AS INTEGER) AS span_days,
           positive - lag(positive) OVER game AS more_positive,
           negative - lag(negative) OVER game AS more_negative
    FROM snapshots WHERE positive >= 0 AND negative >= 0
    WINDOW game AS (PARTITION BY appid ORDER BY run_date)
)
SELECT appid, run_date - CAST(unnest(range(span_days)) AS INTEGER) AS vote_date, span_days,
       more_positive / span_days AS new_positive, more_negative / span_days AS new_negative
FROM steps WHERE span_days IS NOT NULL
