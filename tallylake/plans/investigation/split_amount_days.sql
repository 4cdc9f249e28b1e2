-- uses: valid_transactions
WITH counted AS (
    SELECT * FROM valid_transactions
    WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY created_at, account_id, amount, txn_type NULLS LAST) = 1
)
SELECT account_id, created_at::DATE AS txn_date, txn_type, count(*) AS txn_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount, min(created_at) AS first_at, max(created_at) AS last_at
FROM counted
WHERE amount >= 4000 AND amount < 5000
GROUP BY ALL
HAVING count(*) > 1
