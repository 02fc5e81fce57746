SELECT run_date,
       CAST(row_number() OVER (PARTITION BY run_date ORDER BY appid NULLS LAST, record_id) AS INTEGER)
           AS position,
       record_id, appid, title, owners, discount, languagesAbbs
FROM fetches LEFT JOIN abbreviations USING (languages)
QUALIFY position <= 20
