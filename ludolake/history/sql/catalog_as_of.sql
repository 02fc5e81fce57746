SELECT runs.run_date AS as_of, appid, record_id, owners, ccu, price,
       CAST(runs.run_date - known.run_date AS INTEGER) AS age_days
FROM runs JOIN game_records AS known
  ON epoch_us(arrived_at) < epoch_us(CAST(runs.run_date + 1 AS TIMESTAMP))
WHERE appid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY as_of, appid ORDER BY fetched_at DESC, record_id DESC) = 1
