WITH peaks AS (
    SELECT appid, count(DISTINCT record_id) AS fetches, max(ccu) AS peak_ccu,
           first(fetched_at ORDER BY ccu DESC, fetched_at) FILTER (ccu IS NOT NULL) AS peak_at
    FROM game_records GROUP BY appid
)
SELECT appid, record_id, owners, price, discount, ccu, fetches, peak_ccu, peak_at
FROM games JOIN peaks USING (appid)
