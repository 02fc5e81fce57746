SELECT to_timestamp((floor(epoch(fetched_at) / 300) - steps_back) * 300) AS period_start,
       count(*) AS responses, count(*) FILTER (usable_body IS NULL) AS failures,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (usable_body IS NULL) / count(*) AS failure_share,
       avg(elapsed_ms) AS mean_ms, max(elapsed_ms) AS max_ms
FROM (SELECT *, unnest([0, 1, 2]) AS steps_back FROM attempts)
GROUP BY period_start
