WITH compared AS (
    SELECT coalesce(now.run_date, earlier.next_run_date) AS run_date,
           coalesce(now.appid, earlier.appid) AS appid,
           CASE WHEN earlier.appid IS NULL THEN 'added' WHEN now.appid IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           [name FOR name IN [
               CASE WHEN now.discount IS DISTINCT FROM earlier.discount THEN 'discount' END,
               CASE WHEN now.genre IS DISTINCT FROM earlier.genre THEN 'genre' END,
               CASE WHEN now.languages IS DISTINCT FROM earlier.languages THEN 'languages' END,
               CASE WHEN now.owners IS DISTINCT FROM earlier.owners THEN 'owners' END,
               CASE WHEN now.price IS DISTINCT FROM earlier.price THEN 'price' END,
               CASE WHEN now.publisher IS DISTINCT FROM earlier.publisher THEN 'publisher' END,
               CASE WHEN now.title IS DISTINCT FROM earlier.title THEN 'title' END]
            IF name IS NOT NULL AND now.appid = earlier.appid] AS changed_columns,
           now.record_id, earlier.record_id AS previous_record_id
    FROM (SELECT * FROM snapshots JOIN runs USING (run_date) WHERE run_no > 1) AS now
    FULL JOIN (SELECT * FROM snapshots JOIN runs USING (run_date) WHERE next_run_date IS NOT NULL)
        AS earlier ON now.appid = earlier.appid AND now.run_date = earlier.next_run_date
)
SELECT * FROM compared WHERE change <> 'changed' OR len(changed_columns) > 0
