WITH texts AS (
    SELECT run_date, column_name, value FROM record_values
    WHERE column_name IN ('title', 'developer', 'publisher', 'genre', 'languages')
    UNION ALL
    SELECT run_date, 'languagesAbbs', languagesAbbs
    FROM game_records LEFT JOIN abbreviations USING (languages)
)
SELECT run_date, column_name, count(value) AS evaluated_count,
       count(*) FILTER (length(value) > 255) AS over_chars,
       count(*) FILTER (strlen(value) > 255) AS over_bytes,
       CAST(max(length(value)) AS INTEGER) AS max_chars,
       over_chars = 0 AS success
FROM texts GROUP BY run_date, column_name
