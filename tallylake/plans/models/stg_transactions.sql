-- uses: valid_transactions
SELECT transaction_id, account_id, txn_type, amount, coalesce(merchant, 'Unknown') AS merchant,
       coalesce(lower(category), 'uncategorized') AS category, lower(status) AS status, risk_score,
       coalesce(device_type, 'unknown') AS device_type, coalesce(location_city, 'Unknown') AS location_city,
       coalesce(location_country, 'USA') AS location_country, is_international,
       created_at AS txn_timestamp, created_at::DATE AS txn_date, hour(created_at)::INTEGER AS txn_hour,
       dayofweek(created_at)::INTEGER AS day_of_week
FROM valid_transactions
