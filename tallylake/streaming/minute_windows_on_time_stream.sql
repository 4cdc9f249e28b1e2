-- uses: typed_changes
WITH inserts AS (
    SELECT *, ingested_at > txn_timestamp + INTERVAL 10 MINUTES AS is_late
    FROM typed_changes
    WHERE is_valid AND __op = 'c' AND txn_timestamp IS NOT NULL AND exact_amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, __source_ts_ms ORDER BY ingested_at, msg_offset, msg_partition) = 1
)
SELECT date_trunc('minute', txn_timestamp) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) FILTER (NOT is_late) AS txn_count,
       sum(if(is_late, 0, exact_amount))::DECIMAL(25, 2) AS total_volume, count(*) FILTER (is_late) AS late_count
FROM inserts
GROUP BY window_start
