-- One row per field of each usable message's row image, with its value under the type that fits it.
-- uses: source_messages
WITH names AS (
    SELECT topic, msg_partition, msg_offset, op, source_ts_ms, row_key, is_envelope,
           unnest(json_keys(image)) AS field_name, unnest(json_extract(image, '$.*')) AS value
    FROM source_messages
    WHERE reason IS NULL
)
SELECT * EXCLUDE (is_envelope, value),
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) <> 'NULL' THEN lower(json_type(value)) END AS value_type,
       TRY_CAST(regexp_extract(value::VARCHAR, '^-?\d+$') AS BIGINT) AS id,
       if(value_type = 'number', value->>'$', NULL) AS number,
       if(value_type = 'string', value->>'$', NULL) AS text,
       if(value_type = 'boolean', (value->>'$') = 'true', NULL) AS truth,
       make_timestamp(epoch_us(TRY_CAST(regexp_extract(
           text, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$'
       ) AS TIMESTAMPTZ))) AS instant
FROM names
WHERE is_envelope OR field_name NOT IN ('__op', '__source_ts_ms', '__table', '__db', '__deleted')
