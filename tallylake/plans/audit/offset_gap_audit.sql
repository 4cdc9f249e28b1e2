WITH seen AS (
    SELECT topic, msg_partition, msg_offset FROM change_messages
    UNION SELECT 'bank.public.transactions', msg_partition, msg_offset FROM txn_changes
)
SELECT topic, msg_partition, msg_offset + 1 AS first_missing,
       lead(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - 1 AS last_missing,
       last_missing - msg_offset AS missing_count
FROM seen
QUALIFY missing_count > 0
