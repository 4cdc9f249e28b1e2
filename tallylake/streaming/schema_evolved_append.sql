-- uses: caught_up_changes
SELECT DISTINCT msg_partition, msg_offset, origin, transaction_id, __op, __source_ts_ms, amount, status,
       device_fingerprint, if(origin = 'existing', 'app', txn_channel) AS txn_channel
FROM caught_up_changes
