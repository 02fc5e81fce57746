SELECT appid, title, owners, coalesce(string_agg(column_name, ', ' ORDER BY tag), '') AS tag_names
FROM games LEFT JOIN record_tags USING (record_id) LEFT JOIN game_tag_columns USING (tag)
GROUP BY appid, title, owners
