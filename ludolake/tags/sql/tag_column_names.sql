SELECT tag, base_name, count(*) OVER (PARTITION BY lower(base_name)) AS sharing,
       CASE WHEN sharing = 1 THEN base_name
            ELSE base_name || '_' || left(sha256('tag_' || tag), 16) END AS column_name
FROM (SELECT DISTINCT tag, base_name FROM record_tags)
