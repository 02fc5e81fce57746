SELECT record_id, run_date, appid, title, owners, ccu, price, discount, languagesAbbs
FROM fetches LEFT JOIN abbreviations USING (languages)
