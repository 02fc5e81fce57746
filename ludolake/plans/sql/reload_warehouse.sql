SELECT record_id, run_date, appid, title, developer, publisher, genre, owners, positive, negative,
       playtime, ccu, list_price, price, discount, languagesAbbs
FROM game_records LEFT JOIN abbreviations USING (languages)
WHERE run_date = (SELECT max(run_date) FROM game_records)
