-- uses: counted_transactions
WITH marked AS (
    SELECT *, coalesce(created_at - lag(created_at) OVER in_order > INTERVAL 30 MINUTES, true) AS is_start
    FROM counted_transactions
    WINDOW in_order AS (PARTITION BY account_id ORDER BY created_at)
), numbered AS (
    SELECT *, sum(is_start::INTEGER) OVER (PARTITION BY account_id ORDER BY created_at) AS session FROM marked
)
SELECT account_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS txn_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount
FROM numbered
GROUP BY account_id, session
