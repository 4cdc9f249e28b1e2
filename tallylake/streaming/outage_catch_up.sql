-- uses: caught_up_changes
WITH latest AS (
    SELECT *, count(*) FILTER (origin = 'appended') OVER (PARTITION BY transaction_id) AS backlog_changes
    FROM caught_up_changes
    WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY __source_ts_ms DESC, msg_offset DESC, msg_partition DESC) = 1
)
SELECT transaction_id, __source_ts_ms, account_id, status, coalesce(exact_amount, 0) AS amount,
       coalesce(exact_score, 0)::DECIMAL(4, 3) AS risk_score,
       CASE WHEN exact_score >= 0.9 THEN 'critical' WHEN exact_score >= 0.7 THEN 'high'
            WHEN exact_score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_tier,
       txn_timestamp, backlog_changes
FROM latest
WHERE __op <> 'd' AND txn_timestamp IS NOT NULL
