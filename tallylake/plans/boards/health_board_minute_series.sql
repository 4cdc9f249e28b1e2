SELECT date_trunc('minute', created_at) AS minute_start, count(*) AS txn_count,
       count(*) FILTER (status = 'completed') AS completed, count(*) FILTER (status = 'pending') AS pending,
       count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'flagged') AS flagged,
       (sum(coalesce(amount, 0)) FILTER (status = 'completed'))::DECIMAL(25, 2) AS completed_volume
FROM bank_transactions
WHERE created_at IS NOT NULL
GROUP BY minute_start
ORDER BY minute_start
