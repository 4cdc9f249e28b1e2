WITH high_risk AS (
    SELECT DISTINCT transaction_id, created_at AS txn_at
    FROM bank_transactions
    WHERE risk_score >= 0.7 AND transaction_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT t.*, flag_id, flagged_by, epoch_us(created_at - txn_at) / 1e6 AS delay_seconds
FROM high_risk t LEFT JOIN fraud_flags f
    ON f.transaction_id = t.transaction_id AND created_at BETWEEN txn_at AND txn_at + INTERVAL 1 HOUR
