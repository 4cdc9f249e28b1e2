-- The messages of all four source tables with their body's parts, and the reason if they are unusable.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS message
    FROM change_messages
    WHERE msg_value IS NOT NULL
      AND topic IN ('bank.public.transactions', 'bank.public.accounts', 'bank.public.payments',
                    'bank.public.fraud_flags')
), bodies AS (
    SELECT *, coalesce(json_type(message, '$.payload') = 'OBJECT', false) AS is_wrapped,
           CASE WHEN is_wrapped THEN message->'payload' WHEN json_type(message) = 'OBJECT' THEN message END AS body
    FROM parsed
), parts AS (
    SELECT *, json_exists(body, '$.op') AS is_envelope,
           json_extract(body, if(is_envelope, '$.op', '$.__op')) AS op_json,
           json_extract(body, if(is_envelope, '$.source.ts_ms', '$.__source_ts_ms')) AS time_json,
           json_extract(body, if(is_envelope, '$.source.table', '$.__table')) AS table_json,
           json_extract(body, if(is_envelope, '$.source.db', '$.__db')) AS db_json
    FROM bodies
), images AS (
    SELECT *, if(json_type(op_json) = 'VARCHAR', op_json->>'$', NULL) AS op,
           json_extract(body, CASE WHEN NOT is_envelope THEN '$' WHEN op = 'd' THEN '$.before' ELSE '$.after' END)
               AS image
    FROM parts
), keyed AS (
    SELECT *, TRY_CAST(regexp_extract(time_json::VARCHAR, '^-?\d+$') AS BIGINT) AS source_ts_ms,
           json_extract(image, '$.' || regexp_extract(topic, '([a-z]+)s$', 1) || '_id') AS key_json,
           TRY_CAST(regexp_extract(key_json::VARCHAR, '^-?\d+$') AS BIGINT) AS row_key
    FROM images
)
SELECT *, CASE WHEN body IS NULL THEN 'not_json_object'
               WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd') THEN 'bad_operation'
               WHEN source_ts_ms IS NULL THEN 'no_source_time'
               WHEN row_key IS NULL THEN 'no_key' END AS reason
FROM keyed
