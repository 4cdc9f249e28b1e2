-- Each transaction's newest valid change among those of the earlier load.
-- uses: typed_changes
SELECT * FROM typed_changes
WHERE is_valid AND ingested_at < TIMESTAMP '2025-03-08'
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY __source_ts_ms DESC, msg_offset DESC, msg_partition DESC) = 1
