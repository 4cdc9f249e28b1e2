-- uses: earlier_latest_changes, latest_changes
WITH held AS (
    SELECT refresh_no, account_id, txn_type, date_trunc('minute', txn_timestamp) AS minute_window,
           coalesce(exact_amount, 0) AS amount,
           CASE WHEN exact_score >= 0.9 THEN 3 WHEN exact_score >= 0.7 THEN 2 WHEN exact_score >= 0.4 THEN 1 END AS tier
    FROM (SELECT 1 AS refresh_no, * FROM earlier_latest_changes
          UNION ALL BY NAME SELECT 2 AS refresh_no, * FROM latest_changes)
    WHERE __op <> 'd' AND txn_timestamp IS NOT NULL
), published AS (
    SELECT refresh_no, 'transactions' AS table_name, amount AS control FROM held
    UNION ALL SELECT unnest([1, 2]), 'accounts', coalesce(balance, 0) FROM bank_accounts
    UNION ALL SELECT refresh_no, 'fraud_summary', sum(amount) FROM held WHERE amount > 0
        GROUP BY refresh_no, minute_window, tier
    UNION ALL SELECT refresh_no, 'volume_by_minute', sum(amount) FROM held WHERE amount > 0
        GROUP BY refresh_no, minute_window, txn_type
    UNION ALL SELECT refresh_no, 'account_risk_profile', count(*) FROM held WHERE amount > 0
        GROUP BY refresh_no, account_id
), listed AS (
    SELECT unnest([1, 2]) AS refresh_no, table_name
    FROM unnest(['transactions', 'accounts', 'fraud_summary', 'volume_by_minute', 'account_risk_profile'])
        AS tables (table_name)
)
SELECT refresh_no, table_name, count(control) AS row_count, coalesce(sum(control), 0)::DECIMAL(25, 2) AS control_total
FROM listed LEFT JOIN published USING (refresh_no, table_name)
GROUP BY ALL
