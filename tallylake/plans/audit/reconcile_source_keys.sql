-- uses: latest_changes
WITH source AS (SELECT *, 1 AS present FROM bank_transactions WHERE transaction_id IS NOT NULL),
compared AS (
    SELECT transaction_id, count(present) AS source_rows, __op AS lake_op, __source_ts_ms AS lake_source_ts_ms,
           coalesce(__op <> 'd', false) AS in_lake, max(s.created_at) AS newest,
           bool_or((s.account_id, s.status, s.amount, s.risk_score)
                   IS NOT DISTINCT FROM (l.account_id, l.status, exact_amount, exact_score)) AS agrees
    FROM source s FULL JOIN latest_changes l USING (transaction_id)
    GROUP BY transaction_id, __op, __source_ts_ms
), judged AS (
    SELECT transaction_id,
           CASE WHEN source_rows = 0 THEN if(in_lake, 'missing_in_source', NULL)
                WHEN in_lake THEN if(agrees, NULL, 'differs')
                WHEN newest > (SELECT max(ingested_at) FROM txn_changes) THEN 'delayed'
                ELSE 'missing_in_lake' END AS issue,
           source_rows, lake_op, lake_source_ts_ms
    FROM compared
)
SELECT * FROM judged WHERE issue IS NOT NULL
