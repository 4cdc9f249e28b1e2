-- uses: typed_changes
WITH inserts AS (
    SELECT *, ingested_at > txn_timestamp + INTERVAL 10 MINUTES AS is_late
    FROM typed_changes
    WHERE is_valid AND __op = 'c' AND exact_amount > 0 AND txn_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, __source_ts_ms ORDER BY ingested_at, msg_offset, msg_partition) = 1
)
SELECT date_trunc('minute', txn_timestamp) AS minute_window, txn_type,
       count(*) FILTER (NOT is_late) AS txn_count,
       sum(if(is_late, 0, exact_amount))::DECIMAL(25, 2) AS total_volume,
       count(*) FILTER (is_late) AS late_count,
       sum(if(is_late, exact_amount, 0))::DECIMAL(25, 2) AS late_volume
FROM inserts
GROUP BY ALL
