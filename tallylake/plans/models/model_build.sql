-- uses: stg_transactions, stg_accounts, mart_fraud_metrics, mart_transaction_summary, mart_account_risk_profile
WITH totals (model, materialized, row_count, control_total) AS (
    SELECT 'stg_transactions', 'view', count(*), sum(amount) FROM stg_transactions
    UNION ALL SELECT 'stg_accounts', 'view', count(*), sum(balance) FROM stg_accounts
    UNION ALL SELECT 'mart_fraud_metrics', 'table', count(*), sum(amount) FROM mart_fraud_metrics
    UNION ALL
    SELECT 'mart_transaction_summary', 'table', count(*), sum(total_volume) FROM mart_transaction_summary
    UNION ALL
    SELECT 'mart_account_risk_profile', 'table', count(*), sum(total_volume) FROM mart_account_risk_profile
)
SELECT * REPLACE (coalesce(control_total, 0)::DECIMAL(25, 2) AS control_total) FROM totals
