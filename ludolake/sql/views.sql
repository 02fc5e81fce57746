-- Views that the statements share. DuckDB skips those that a statement does not use.
WITH RECURSIVE
-- Every row of game_records, with its texts read as numbers, lists and tags.
records AS (
    SELECT *,
           CASE WHEN regexp_full_match(discount, '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(discount AS DOUBLE) END AS discount_number,
           CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(price AS DOUBLE) END AS price_number,
           CASE WHEN regexp_full_match(list_price, '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(list_price AS DOUBLE) END AS list_price_number,
           discount IS NOT NULL AND NOT coalesce(discount_number BETWEEN 0 AND 100, false)
               AS bad_discount,
           owners IS NOT NULL AND owners NOT IN (SELECT label FROM owner_buckets) AS bad_owners,
           list_distinct([trim(g, ' ') FOR g IN string_split(genre, ',') IF trim(g, ' ') <> ''])
               AS genres,
           [regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR piece IN string_split(languages, ',')
            IF regexp_matches(piece, '[^\x00-\x20]')] AS pieces,
           CASE WHEN json_valid(tags) THEN CASE WHEN json_type(tags) = 'OBJECT' THEN tags END END
               AS tag_object
    FROM game_records
),
runs AS (
    SELECT run_date,
           row_number() OVER (ORDER BY run_date) AS run_no,
           lag(run_date) OVER (ORDER BY run_date) AS previous_run_date,
           lead(run_date) OVER (ORDER BY run_date) AS next_run_date
    FROM (SELECT DISTINCT run_date FROM game_records)
),
-- Each fetch once; each game's last record per run; each game's last record of all.
fetches AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY record_id) = 1
),
snapshots AS (
    SELECT * FROM records
    WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY appid, run_date ORDER BY fetched_at DESC, record_id DESC) = 1
),
games AS (
    SELECT * FROM records
    WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, record_id DESC) = 1
),
record_tags AS (
    SELECT fetches.record_id, entry.key AS tag, CAST(entry.value AS BIGINT) AS votes,
           'tag_' || regexp_replace(entry.key, '[^a-zA-Z0-9_]', '_', 'g') AS base_name
    FROM fetches, json_each(fetches.tag_object) AS entry
    WHERE entry.type IN ('BIGINT', 'UBIGINT')
),
game_tags AS (
    SELECT appid, ccu, tag, votes, base_name FROM games JOIN record_tags USING (record_id)
),
game_tag_columns AS (
    SELECT tag,
           CASE WHEN count(*) OVER (PARTITION BY lower(base_name)) = 1 THEN base_name
                ELSE base_name || '_' || left(sha256('tag_' || tag), 16) END AS column_name
    FROM (SELECT DISTINCT tag, base_name FROM game_tags)
),
reviews AS (
    SELECT * FROM game_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC) = 1
),
-- Every row of api_responses; each attempt once; each request's answer.
responses AS (
    SELECT *,
           contains(url, 'appdetails') AS is_detail,
           CASE WHEN status = 200 AND json_valid(body)
                THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS usable_body
    FROM api_responses
),
attempts AS (
    SELECT DISTINCT * FROM responses
),
answers AS (
    SELECT run_date, url, response_id FROM attempts
    WHERE usable_body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, url ORDER BY fetched_at, response_id) = 1
),
-- The records in each usable attempt, and in each answer.
record_texts AS (
    SELECT response_id, run_date, url, fetched_at, is_detail, CAST(usable_body AS JSON) AS record
    FROM attempts WHERE is_detail AND usable_body IS NOT NULL
    UNION ALL
    SELECT response_id, run_date, url, fetched_at, is_detail, entry.value
    FROM attempts, json_each(CASE WHEN NOT is_detail THEN usable_body END) AS entry
    WHERE entry.type = 'OBJECT'
),
api_records AS (
    SELECT *,
           CASE WHEN json_type(record, '$.appid') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(record ->> 'appid' AS BIGINT) END AS appid,
           record ->> 'title' AS title,
           record ->> 'owners' AS owners,
           record ->> 'price' AS price,
           record ->> 'discount' AS discount,
           record ->> 'languages' AS languages
    FROM record_texts
),
answer_records AS (
    SELECT * FROM api_records WHERE response_id IN (SELECT response_id FROM answers)
),
-- The shortened form of each language list.
language_lists AS (
    SELECT languages FROM game_records
    UNION
    SELECT languages FROM api_records
),
language_list_pieces AS (
    SELECT languages,
           generate_subscripts(list, 1) AS place,
           regexp_replace(unnest(list), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS piece
    FROM (SELECT languages, string_split(rtrim(languages, ','), ',') AS list FROM language_lists)
),
abbreviations AS (
    SELECT languages, string_agg(coalesce(code, piece), ',' ORDER BY place) AS languagesAbbs
    FROM language_list_pieces LEFT JOIN language_codes ON piece = language_name
    GROUP BY languages
),
-- The outcome of each stored rule on each run.
record_values AS (
    SELECT run_date, column_name, value
    FROM (SELECT run_date, CAST(COLUMNS(* EXCLUDE (record_id, run_date, fetched_at, arrived_at)) AS VARCHAR)
          FROM game_records)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run_date))))
),
rule_counts AS (
    SELECT run_date, rule_id,
           count(*) FILTER (rule_kind = 'not_null' OR value IS NOT NULL) AS evaluated_count,
           count(*) FILTER (CASE rule_kind
               WHEN 'not_null' THEN value IS NULL
               WHEN 'between' THEN value IS NOT NULL AND NOT (
                   regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
                   AND coalesce(TRY_CAST(value AS DOUBLE) >= lo, true)
                   AND coalesce(TRY_CAST(value AS DOUBLE) <= hi, true))
               WHEN 'in_set' THEN value IS NOT NULL AND NOT coalesce(list_contains(allowed, value), false)
               WHEN 'max_length' THEN length(value) > hi
           END) AS unexpected_count
    FROM record_values JOIN quality_rules USING (column_name)
    WHERE rule_kind IN ('not_null', 'between', 'in_set', 'max_length')
    GROUP BY run_date, rule_id
),
rule_outcomes AS (
    SELECT run_date, rule_id, suite, row_count, evaluated_count, unexpected_count,
           coalesce(evaluated_count = 0
                    OR (evaluated_count - unexpected_count) / evaluated_count >= coalesce(mostly, 1),
                    false) AS success
    FROM (SELECT run_date, count(*) AS row_count FROM game_records GROUP BY run_date)
    JOIN quality_rules ON true
    LEFT JOIN rule_counts USING (run_date, rule_id)
)
