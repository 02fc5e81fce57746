WITH publishers AS (
    SELECT lower(trim(publisher, ' ')) AS publisher_key, count(*) AS games,
           CAST(coalesce(sum(CAST(replace(split_part(label, ' .. ', 1), ',', '') AS BIGINT)), 0) AS BIGINT)
               AS owners_low,
           CAST(coalesce(sum(ccu), 0) AS BIGINT) AS players,
           sum(positive) FILTER (negative IS NOT NULL) / nullif(sum(positive + negative), 0) AS approval
    FROM games LEFT JOIN owner_buckets ON owners = label
    WHERE trim(publisher, ' ') <> ''
    GROUP BY publisher_key
)
SELECT *, rank() OVER (ORDER BY owners_low DESC) AS league_rank FROM publishers
