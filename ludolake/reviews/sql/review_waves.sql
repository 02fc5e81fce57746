WITH days AS (
    SELECT appid, CAST(make_timestamp(epoch_us(created_at)) AS DATE) AS review_date,
           count(*) AS votes, count(*) FILTER (NOT voted_up) AS negative
    FROM reviews WHERE voted_up IS NOT NULL
    GROUP BY appid, review_date
),
compared AS (
    SELECT *,
           (SELECT (coalesce(sum(negative), 0) + 1) / (coalesce(sum(votes), 0) + 2)
            FROM days AS other
            WHERE other.appid = days.appid AND other.review_date <> days.review_date) AS usual_share
    FROM days
)
SELECT *, (negative - votes * usual_share) / sqrt(votes * usual_share * (1 - usual_share)) AS score
FROM compared WHERE negative >= 3 AND score >= 3
