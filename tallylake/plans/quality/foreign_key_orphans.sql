WITH account_pointers (child_table, child_column, missing_id) AS (
    SELECT 'bank_transactions', 'account_id', account_id FROM bank_transactions
    UNION ALL SELECT 'bank_payments', 'from_account', from_account FROM bank_payments
    UNION ALL SELECT 'bank_payments', 'to_account', to_account FROM bank_payments
    UNION ALL SELECT 'fraud_flags', 'account_id', account_id FROM fraud_flags
), dangling AS (
    SELECT * FROM account_pointers ANTI JOIN bank_accounts ON account_id = missing_id
    UNION ALL
    SELECT 'fraud_flags', 'transaction_id', transaction_id
    FROM fraud_flags ANTI JOIN bank_transactions USING (transaction_id)
)
SELECT *, count(*) AS child_rows FROM dangling WHERE missing_id IS NOT NULL GROUP BY ALL
