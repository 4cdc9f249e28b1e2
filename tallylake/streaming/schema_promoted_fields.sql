-- uses: transaction_messages
SELECT msg_partition, msg_offset, transaction_id, device_fingerprint, txn_channel FROM transaction_messages
