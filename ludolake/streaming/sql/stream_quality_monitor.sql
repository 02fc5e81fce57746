SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS records,
       count(*) FILTER (appid IS NULL) AS null_appids,
       count(*) FILTER (bad_discount) AS bad_discounts,
       count(*) FILTER (bad_owners) AS bad_owners,
       NOT bool_or(appid IS NULL OR bad_discount OR fetches.bad_owners) AS success,
       count(*) FILTER (epoch_us(arrived_at) - epoch_us(fetched_at) > 3600000000) AS late_records
FROM fetches GROUP BY hour_start
