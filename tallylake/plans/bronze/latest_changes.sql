-- Each transaction's newest valid change.
-- uses: typed_changes
SELECT * FROM typed_changes
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY __source_ts_ms DESC, msg_offset DESC, msg_partition DESC) = 1
