SELECT run_date, rule_id, suite, row_count, evaluated_count, unexpected_count, success
FROM rule_outcomes
