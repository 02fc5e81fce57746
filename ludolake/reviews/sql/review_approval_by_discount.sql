WITH in_context AS (
    SELECT reviews.appid, voted_up,
           CASE WHEN discount_number > 0 AND discount_number <= 100 THEN 'sale'
                WHEN discount_number = 0 THEN 'regular' ELSE 'unknown' END AS price_state
    FROM reviews LEFT JOIN records ON records.appid = reviews.appid AND fetched_at <= created_at
    WHERE voted_up IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT appid, price_state, count(*) AS reviews, count(*) FILTER (voted_up) AS positive,
       count(*) FILTER (voted_up) / count(*) AS approval
FROM in_context GROUP BY appid, price_state
