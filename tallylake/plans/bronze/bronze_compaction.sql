-- uses: typed_changes
WITH segments AS (
    SELECT DISTINCT msg_partition, msg_offset,
           if(ingested_at < TIMESTAMP '2025-03-10', 'snapshot', 'tail') AS segment,
           transaction_id, __op, __source_ts_ms, account_id, amount, status, created_at, ingested_at
    FROM typed_changes
    WHERE is_valid
)
SELECT * FROM segments
QUALIFY segment = 'tail' OR row_number() OVER (
    PARTITION BY transaction_id, segment ORDER BY __source_ts_ms DESC, msg_offset DESC, msg_partition DESC) = 1
