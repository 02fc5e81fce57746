WITH uses AS (
    SELECT appid, lower(word) AS term, count(*) AS uses,
           count(*) OVER (PARTITION BY lower(word)) AS games_using
    FROM (SELECT appid, unnest(regexp_extract_all(review_text, '\p{L}+')) AS word FROM reviews)
    GROUP BY appid, lower(word)
),
scored AS (
    SELECT *, uses * ln((SELECT count(DISTINCT appid) FROM uses) / games_using) AS score FROM uses
)
SELECT appid,
       CAST(row_number() OVER (PARTITION BY appid ORDER BY round(score, 6) DESC, term) AS INTEGER)
           AS position,
       term, uses, games_using, score
FROM scored WHERE score > 0
QUALIFY position <= 10
