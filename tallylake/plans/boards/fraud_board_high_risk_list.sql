-- uses: ranged_transactions
SELECT time_range, transaction_id, account_id, full_name, txn_type, amount, merchant, t.status, risk_score,
       location_city, is_international, device_type, t.created_at
FROM ranged_transactions t JOIN bank_accounts USING (account_id)
WHERE risk_score >= 0.7 AND time_range IN ('last_hour', 'all_time')
QUALIFY row_number() OVER (
    PARTITION BY time_range
    ORDER BY risk_score DESC, transaction_id, account_id, txn_type, amount, merchant, t.status, location_city,
             is_international, device_type, t.created_at) <= 50
