-- Each valid transaction that has a time, once.
-- uses: valid_transactions
SELECT transaction_id, account_id, created_at, amount, is_confirmed
FROM valid_transactions
WHERE created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at, account_id, amount) = 1
