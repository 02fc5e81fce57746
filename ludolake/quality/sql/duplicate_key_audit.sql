SELECT run_date, appid, count(*) AS row_count, count(DISTINCT record_id) AS fetches,
       [name FOR name IN [CASE WHEN count(DISTINCT [ccu]) > 1 THEN 'ccu' END,
                          CASE WHEN count(DISTINCT [discount]) > 1 THEN 'discount' END,
                          CASE WHEN count(DISTINCT [languages]) > 1 THEN 'languages' END,
                          CASE WHEN count(DISTINCT [owners]) > 1 THEN 'owners' END,
                          CASE WHEN count(DISTINCT [price]) > 1 THEN 'price' END,
                          CASE WHEN count(DISTINCT [title]) > 1 THEN 'title' END]
        IF name IS NOT NULL] AS conflicting_columns,
       last(record_id ORDER BY fetched_at, record_id) AS latest_record_id
FROM game_records WHERE appid IS NOT NULL
GROUP BY run_date, appid HAVING count(*) > 1
