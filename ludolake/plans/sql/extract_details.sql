WITH requests AS (
    SELECT run_date, list_id, 'https://catalog.example/api?request=appdetails&appid=' || piece AS url
    FROM (SELECT run_date, list_id,
                 unnest(string_split(replace(replace(id_text, '[', ''), ']', ''), ', ')) AS piece
          FROM id_lists)
    WHERE regexp_full_match(piece, '[0-9]+')
)
SELECT run_date, list_id, url, response_id IS NOT NULL AS answered,
       appid, title, owners, discount, languages
FROM requests LEFT JOIN answer_records USING (run_date, url)
