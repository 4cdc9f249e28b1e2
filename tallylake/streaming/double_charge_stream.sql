WITH charges AS (
    SELECT DISTINCT transaction_id, account_id, merchant, amount, created_at
    FROM bank_transactions
    WHERE txn_type = 'payment' AND amount > 0
)
SELECT c.*, first(o.transaction_id ORDER BY o.created_at, o.transaction_id) AS original_transaction_id
FROM charges c JOIN charges o USING (account_id, merchant, amount)
WHERE o.transaction_id <> c.transaction_id AND c.created_at <= o.created_at + INTERVAL 60 SECONDS
  AND (o.created_at, o.transaction_id) < (c.created_at, c.transaction_id)
GROUP BY ALL
