SELECT appid, CAST(make_timestamp(epoch_us(created_at)) AS DATE) AS review_date, count(*) AS reviews,
       count(*) FILTER (voted_up) AS positive, count(*) FILTER (NOT voted_up) AS negative,
       count(*) FILTER (updated_at > created_at) AS edited,
       count(*) FILTER (voted_up) / nullif(count(voted_up), 0) AS approval
FROM reviews GROUP BY appid, review_date
