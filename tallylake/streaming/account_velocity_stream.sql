-- uses: counted_transactions
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, created_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM counted_transactions
)
SELECT account_id, window_start, window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS txn_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount, max(amount) AS max_amount
FROM placed
GROUP BY account_id, window_start
HAVING count(*) >= 5
