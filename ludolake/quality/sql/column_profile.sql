WITH top_values AS (
    SELECT run_date, column_name, value AS top_value, count(*) AS top_count
    FROM record_values WHERE value IS NOT NULL
    GROUP BY run_date, column_name, value
    QUALIFY row_number() OVER (PARTITION BY run_date, column_name ORDER BY top_count DESC, value) = 1
)
SELECT *
FROM (SELECT run_date, column_name, count(*) AS row_count,
             count(*) FILTER (value IS NULL) AS null_count,
             count(*) FILTER (value = '') AS empty_count,
             count(DISTINCT value) AS distinct_count,
             CAST(min(length(value)) AS INTEGER) AS min_length,
             CAST(max(length(value)) AS INTEGER) AS max_length
      FROM record_values GROUP BY run_date, column_name)
LEFT JOIN top_values USING (run_date, column_name)
