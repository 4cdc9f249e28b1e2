-- uses: typed_changes, live_transactions
WITH earlier AS (
    SELECT * FROM typed_changes
    WHERE is_valid AND ingested_at < TIMESTAMP '2025-03-12 18:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY __source_ts_ms DESC, msg_offset DESC, msg_partition DESC) = 1
), old AS (
    SELECT txn_timestamp::DATE AS txn_date, txn_type, count(*), sum(exact_amount)
    FROM earlier
    WHERE __op <> 'd' AND txn_timestamp IS NOT NULL AND exact_amount > 0
    GROUP BY ALL
), new AS (
    SELECT txn_date, txn_type, count(*) AS txn_count, sum(amount)::DECIMAL(25, 2) AS total_volume
    FROM live_transactions
    GROUP BY ALL
)
SELECT *, txn_date IN (SELECT txn_date FROM ((FROM old EXCEPT FROM new) UNION (FROM new EXCEPT FROM old)))
           AS date_changed
FROM new
