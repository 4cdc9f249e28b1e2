-- The uniform change record. Its row image is JSON text, whose spelling differs between engines.
-- uses: opened_messages
SELECT topic, msg_partition, msg_offset, if(is_envelope, 'envelope', 'flat') AS form, is_wrapped, op,
       source_ts_ms,
       if(json_type(table_json) = 'VARCHAR', table_json->>'$', NULL) AS source_table,
       if(json_type(db_json) = 'VARCHAR', db_json->>'$', NULL) AS source_db,
       op = 'd' AS is_deleted, row_key,
       if(is_envelope, image, json_merge_patch(image,
           '{"__op":null,"__source_ts_ms":null,"__table":null,"__db":null,"__deleted":null}'))::VARCHAR
           AS row_json
FROM opened_messages
WHERE reason IS NULL
