WITH aged AS (
    SELECT *, row_number() OVER (
        ORDER BY __source_ts_ms DESC NULLS LAST, msg_offset DESC, msg_partition DESC) <= 1000 AS is_recent
    FROM txn_changes
)
SELECT __op, count(*) AS total_count, count(*) FILTER (is_recent) AS recent_count,
       count(*) FILTER (is_recent AND transaction_id IS NULL) AS recent_null_ids,
       count(*) FILTER (is_recent AND amount < 0) AS recent_negative_amounts
FROM aged
GROUP BY __op
