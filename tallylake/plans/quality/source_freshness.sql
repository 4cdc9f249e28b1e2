WITH newest AS (
    SELECT 'bank_transactions' AS table_name, max(created_at) AS latest_at FROM bank_transactions
    UNION ALL SELECT 'bank_accounts', max(updated_at) FROM bank_accounts
    UNION ALL SELECT 'bank_payments', max(created_at) FROM bank_payments
    UNION ALL SELECT 'fraud_flags', max(created_at) FROM fraud_flags
)
SELECT *, epoch_us(TIMESTAMP '2025-03-14 18:00:00' - latest_at) / 1e6 AS age_seconds,
       if(age_seconds <= 120, 'pass', if(age_seconds <= 300, 'warn', 'error')) AS freshness
FROM newest
