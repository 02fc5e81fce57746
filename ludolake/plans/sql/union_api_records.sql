SELECT response_id, api_records.run_date,
       CASE WHEN is_detail THEN 'details' ELSE 'listing' END AS source,
       appid, title, owners, discount, record ->> 'genre' AS genre, languages,
       CASE WHEN json_type(record, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(record ->> 'rating' AS DOUBLE) END AS rating,
       CASE WHEN json_type(record, '$.platforms') = 'ARRAY'
            THEN json_extract_string(record, '$.platforms[*]') END AS platforms
FROM api_records JOIN api_responses USING (response_id)
