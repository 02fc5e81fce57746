SELECT record_id, run_date, appid, title, owners, ccu, price, discount, languages, tags
FROM fetches JOIN runs USING (run_date)
WHERE run_date > (SELECT max(run_date) - 14 FROM runs)
   OR date_trunc('week', next_run_date) > date_trunc('week', run_date)
