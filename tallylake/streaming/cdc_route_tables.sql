-- uses: opened_messages
WITH routed AS (
    SELECT topic,
           CASE WHEN topic NOT IN ('bank.public.transactions', 'bank.public.accounts', 'bank.public.payments')
                    THEN 'ignored'
                WHEN m.msg_value IS NULL THEN 'tombstone'
                WHEN reason IS NOT NULL THEN 'quarantine'
                ELSE replace(topic, 'bank.public.', 'bronze_') END AS destination,
           if(reason IS NULL, op, NULL) AS op, if(reason IS NULL, row_key, NULL) AS row_key
    FROM change_messages m LEFT JOIN opened_messages USING (topic, msg_partition, msg_offset)
)
SELECT topic, destination, op, count(*) AS message_count, count(DISTINCT row_key) AS key_count
FROM routed
GROUP BY ALL
