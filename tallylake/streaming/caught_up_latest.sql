-- Each transaction's newest change once the backlog has been ingested.
-- uses: caught_up_changes
SELECT * FROM caught_up_changes
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY __source_ts_ms DESC, msg_offset DESC, msg_partition DESC) = 1
