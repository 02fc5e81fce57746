WITH suites AS (
    SELECT suite, run_date, count(*) AS rules, count(*) FILTER (success) AS rules_passed,
           bool_and(success) AS success,
           CAST(coalesce(sum(unexpected_count), 0) AS BIGINT) AS unexpected_total
    FROM rule_outcomes GROUP BY suite, run_date
)
SELECT *,
       (SELECT max(run_date) FROM suites AS earlier
        WHERE earlier.suite = suites.suite AND earlier.run_date <= suites.run_date AND earlier.success)
           AS last_success_date
FROM suites
