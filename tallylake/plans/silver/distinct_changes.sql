-- One change per transaction and source time: the last delivered.
-- uses: typed_changes
SELECT * FROM typed_changes
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, __source_ts_ms ORDER BY msg_offset DESC, msg_partition DESC) = 1
