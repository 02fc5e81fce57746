SELECT appid, record_id, run_date, title, owners, ccu, price, discount, first_run_date
FROM games
JOIN (SELECT appid, min(run_date) AS first_run_date FROM game_records GROUP BY appid) USING (appid)
