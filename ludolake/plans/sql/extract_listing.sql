SELECT run_date,
       TRY_CAST(regexp_extract(url, 'page=(-?[0-9]+)', 1) AS BIGINT) AS page,
       appid, title, record ->> 'publisher' AS publisher, owners,
       CASE WHEN json_type(record, '$.ccu') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(record ->> 'ccu' AS BIGINT) END AS ccu,
       price, discount
FROM answer_records
WHERE NOT is_detail
