SELECT run_date, url, response_id, appid, title, languagesAbbs
FROM answer_records LEFT JOIN abbreviations USING (languages)
WHERE is_detail
