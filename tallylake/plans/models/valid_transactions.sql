-- The exported rows that have both ids and a plausible amount, and whether anybody flagged them.
SELECT *, EXISTS (FROM fraud_flags f WHERE f.transaction_id = t.transaction_id) AS is_confirmed
FROM bank_transactions t
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0 AND amount < 1000000
