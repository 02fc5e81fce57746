SELECT appid AS tagged_appid, tag, column_name, votes
FROM games LEFT JOIN record_tags USING (record_id) LEFT JOIN game_tag_columns USING (tag)
