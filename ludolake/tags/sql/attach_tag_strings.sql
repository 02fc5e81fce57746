SELECT appid, run_date, title, owners, coalesce(string_agg(base_name, ', ' ORDER BY tag), '') AS tag_names
FROM snapshots LEFT JOIN record_tags USING (record_id)
GROUP BY appid, run_date, title, owners
