-- uses: live_transactions
SELECT minute_window, txn_type, count(*) AS txn_count, sum(amount)::DECIMAL(25, 2) AS total_volume
FROM live_transactions
GROUP BY ALL
