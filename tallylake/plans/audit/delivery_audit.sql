-- uses: typed_changes
WITH messages AS (
    SELECT msg_partition, msg_offset, transaction_id, __source_ts_ms, __op, ingested_at, is_valid,
           count(*) AS copies
    FROM typed_changes
    GROUP BY ALL
), compared AS (
    SELECT m.*, bool_or(e.__source_ts_ms = m.__source_ts_ms AND e.__op = m.__op) AS is_replay,
           bool_or(e.__source_ts_ms > m.__source_ts_ms) AS is_overtaken
    FROM messages m LEFT JOIN messages e
        ON m.is_valid AND e.is_valid AND e.transaction_id = m.transaction_id
           AND e.msg_partition = m.msg_partition AND e.msg_offset < m.msg_offset
    GROUP BY ALL
)
SELECT ingested_at::DATE AS ingest_date, msg_partition, sum(copies)::BIGINT AS row_count,
       count(*) AS message_count, count(*) FILTER (NOT is_valid) AS invalid_count,
       count(*) FILTER (is_replay) AS replay_count, count(*) FILTER (is_overtaken) AS out_of_order_count,
       count(*) FILTER (is_valid AND epoch_us(ingested_at) > (__source_ts_ms::HUGEINT + 600000) * 1000)
           AS late_count
FROM compared
GROUP BY ALL
