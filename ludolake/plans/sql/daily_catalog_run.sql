WITH loaded AS (
    SELECT detail.run_date, detail.appid, detail.title, detail.owners, detail.discount, languagesAbbs
    FROM answer_records AS listed
    JOIN answer_records AS detail
      ON detail.run_date = listed.run_date
     AND detail.url = 'https://catalog.example/api?request=appdetails&appid=' || listed.appid
    LEFT JOIN abbreviations ON abbreviations.languages = detail.languages
    WHERE NOT listed.is_detail AND listed.appid <> 22490
)
SELECT *,
       bool_and(appid IS NOT NULL
                AND (discount IS NULL
                     OR (regexp_full_match(discount, '-?[0-9]+(\.[0-9]+)?')
                         AND TRY_CAST(discount AS DOUBLE) BETWEEN 0 AND 100))
                AND (owners IS NULL OR owners IN (SELECT label FROM owner_buckets)))
           OVER (PARTITION BY run_date) AS run_passed
FROM loaded
