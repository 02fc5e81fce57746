SELECT piece, count(DISTINCT record_id) AS records, count(DISTINCT appid) AS games,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date,
       (SELECT min(code) FROM language_codes
        WHERE translate(language_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(piece, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
           AS suggested_code
FROM (SELECT record_id, appid, run_date, unnest(pieces) AS piece FROM records)
WHERE piece NOT IN (SELECT language_name FROM language_codes)
GROUP BY piece
