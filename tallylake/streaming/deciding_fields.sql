-- The image fields of each row's newest change since the extract.
-- uses: image_fields
SELECT * FROM image_fields
WHERE source_ts_ms >= epoch_ms(TIMESTAMP '2025-03-13')
QUALIFY rank() OVER (
    PARTITION BY topic, row_key ORDER BY source_ts_ms DESC, msg_offset DESC, msg_partition DESC) = 1
