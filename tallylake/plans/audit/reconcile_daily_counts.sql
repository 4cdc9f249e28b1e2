-- uses: typed_changes, latest_changes
WITH sightings AS (
    SELECT 'source' AS layer, transaction_id, created_at::DATE AS txn_date
    FROM bank_transactions
    WHERE transaction_id IS NOT NULL
    UNION SELECT 'bronze', transaction_id, txn_timestamp::DATE FROM typed_changes WHERE is_valid AND __op <> 'd'
    UNION SELECT 'current', transaction_id, txn_timestamp::DATE FROM latest_changes WHERE __op <> 'd'
)
SELECT txn_date, count(*) FILTER (layer = 'source') AS source_count,
       count(*) FILTER (layer = 'bronze') AS bronze_count, count(*) FILTER (layer = 'current') AS current_count,
       source_count - current_count AS shortfall, if(shortfall <= 0, 'pass', 'delayed') AS verdict
FROM sightings
GROUP BY txn_date
