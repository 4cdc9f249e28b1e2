SELECT CASE WHEN transaction_id IS NULL THEN 'null_transaction_id'
            WHEN account_id IS NULL THEN 'null_account_id'
            WHEN amount IS NULL THEN 'null_amount'
            WHEN amount <= 0 THEN 'amount_not_positive'
            WHEN amount >= 1000000 THEN 'amount_too_large' END AS reason,
       transaction_id, account_id, txn_type, amount, status, created_at
FROM bank_transactions
WHERE reason IS NOT NULL
