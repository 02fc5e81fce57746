SELECT record_id, run_date, appid, discount, owners,
       appid IS NULL OR bad_discount OR bad_owners AS quarantined,
       [rule FOR rule IN [CASE WHEN appid IS NULL THEN 'appid' END,
                          CASE WHEN bad_discount THEN 'discount' END,
                          CASE WHEN bad_owners THEN 'owners' END] IF rule IS NOT NULL] AS broken_rules
FROM fetches
