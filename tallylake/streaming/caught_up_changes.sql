-- The stored bronze rows and the backlog's messages at positions that bronze lacks.
-- uses: typed_changes, transaction_messages
SELECT *, 'existing' AS origin FROM typed_changes
UNION ALL BY NAME
SELECT *, 'appended' AS origin, true AS is_valid
FROM transaction_messages ANTI JOIN txn_changes USING (msg_partition, msg_offset)
