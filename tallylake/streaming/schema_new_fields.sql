-- uses: image_fields
WITH declared AS (
    SELECT replace(table_name, 'bank_', 'bank.public.') AS topic, column_name AS field_name
    FROM information_schema.columns
    WHERE column_name NOT IN ('device_fingerprint', 'txn_channel')
)
SELECT topic, field_name, count(*) AS message_count, count(value_type) AS filled_count,
       min(source_ts_ms) AS first_source_ts_ms, max(source_ts_ms) AS last_source_ts_ms
FROM image_fields ANTI JOIN declared USING (topic, field_name)
GROUP BY ALL
