-- uses: latest_changes
SELECT transaction_id, __source_ts_ms, __op, account_id, txn_type, coalesce(exact_amount, 0) AS amount,
       merchant, merchant_category, category, status, coalesce(exact_score, 0)::DECIMAL(4, 3) AS risk_score,
       ip_address, device_type, location_city, location_country, is_international,
       txn_timestamp, txn_timestamp::DATE AS txn_date, hour(txn_timestamp)::INTEGER AS txn_hour,
       CASE WHEN exact_score >= 0.9 THEN 'critical' WHEN exact_score >= 0.7 THEN 'high'
            WHEN exact_score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_tier,
       coalesce(exact_amount, 0) >= 5000 AS is_large_transaction,
       txn_hour NOT BETWEEN 6 AND 22 AS is_after_hours,
       isodow(txn_timestamp) >= 6 AS is_weekend
FROM latest_changes
WHERE __op <> 'd' AND txn_timestamp IS NOT NULL
