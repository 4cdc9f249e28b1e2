-- uses: opened_messages
SELECT topic, msg_partition, msg_offset, msg_time, reason, msg_value
FROM opened_messages
WHERE reason IS NOT NULL
