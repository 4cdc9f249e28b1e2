-- uses: alerting_transactions
SELECT * FROM alerting_transactions
WHERE created_at > TIMESTAMP '2025-03-03'
ORDER BY created_at, transaction_id, account_id, txn_type, amount, merchant, status, risk_score,
         is_international, location_city, location_country, device_type
LIMIT 50
