-- uses: earlier_latest_changes, live_transactions
WITH views AS (
    SELECT true AS was, txn_timestamp::DATE AS txn_date, exact_amount AS amount, status
    FROM earlier_latest_changes
    WHERE __op <> 'd' AND txn_timestamp IS NOT NULL AND exact_amount > 0
    UNION ALL SELECT false, txn_date, amount, status FROM live_transactions
)
SELECT txn_date, count(*) FILTER (was) AS count_then, count(*) FILTER (NOT was) AS count_now,
       sum(if(was, amount, 0))::DECIMAL(25, 2) AS amount_then,
       sum(if(was, 0, amount))::DECIMAL(25, 2) AS amount_now,
       count(*) FILTER (was AND status = 'flagged') AS flagged_then,
       count(*) FILTER (NOT was AND status = 'flagged') AS flagged_now,
       (amount_now - amount_then)::DECIMAL(25, 2) AS amount_change
FROM views
GROUP BY txn_date
