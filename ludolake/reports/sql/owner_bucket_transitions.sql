SELECT from_owners, to_owners, count(*) AS steps, count(DISTINCT appid) AS games,
       count(*) / sum(count(*)) OVER (PARTITION BY from_owners) AS share
FROM (SELECT appid, owners AS from_owners,
             lead(owners) OVER (PARTITION BY appid ORDER BY run_date) AS to_owners
      FROM snapshots JOIN owner_buckets ON owners = label)
WHERE to_owners IS NOT NULL
GROUP BY from_owners, to_owners
