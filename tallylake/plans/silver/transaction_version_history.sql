-- uses: distinct_changes
WITH followed AS (
    SELECT *, lead(__source_ts_ms) OVER in_order AS valid_to_ms, lead(__op) OVER in_order AS next_op
    FROM distinct_changes
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY __source_ts_ms)
)
SELECT transaction_id,
       (row_number() OVER (PARTITION BY transaction_id ORDER BY __source_ts_ms))::INTEGER AS version_no,
       __source_ts_ms AS valid_from_ms, valid_to_ms, valid_to_ms IS NULL AS is_current,
       coalesce(next_op = 'd', false) AS ended_by_delete,
       account_id, status, exact_amount AS amount, exact_score AS risk_score
FROM followed
WHERE __op <> 'd'
