-- uses: typed_changes
WITH judged AS (
    SELECT ingested_at::DATE AS ingest_date,
           CASE WHEN NOT is_valid THEN 'invalid'
                WHEN row_number() OVER (PARTITION BY transaction_id, is_valid
                    ORDER BY __source_ts_ms DESC, msg_offset DESC, msg_partition DESC) > 1 THEN 'superseded'
                WHEN __op = 'd' THEN 'deleting'
                WHEN txn_timestamp IS NULL THEN 'unreadable_time'
                WHEN exact_amount > 0 THEN 'in_gold'
                ELSE 'amount_not_positive' END AS outcome
    FROM typed_changes
)
SELECT ingest_date, count(*) AS row_count,
       count(*) FILTER (outcome = 'invalid') AS invalid,
       count(*) FILTER (outcome = 'deleting') AS deleting,
       count(*) FILTER (outcome = 'unreadable_time') AS unreadable_time,
       count(*) FILTER (outcome = 'amount_not_positive') AS amount_not_positive,
       count(*) FILTER (outcome = 'in_gold') AS in_gold,
       count(*) FILTER (outcome = 'superseded') AS superseded
FROM judged
GROUP BY ingest_date
