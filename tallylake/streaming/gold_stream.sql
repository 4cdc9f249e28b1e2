-- uses: gold_fraud_summary, gold_volume_by_minute, gold_account_risk_profile
SELECT gold_table, minute_window, label, account_id, txn_count, total_amount, avg_risk_score, flagged_count,
       fraud_rate_pct, last_txn
FROM (
    SELECT 'fraud_summary' AS gold_table, risk_tier AS label, transaction_count AS txn_count, *
    FROM gold_fraud_summary
    UNION ALL BY NAME
    SELECT 'volume_by_minute' AS gold_table, txn_type AS label, total_volume AS total_amount, *
    FROM gold_volume_by_minute
    UNION ALL BY NAME
    SELECT 'account_risk_profile' AS gold_table, total_txns AS txn_count, * FROM gold_account_risk_profile
)
