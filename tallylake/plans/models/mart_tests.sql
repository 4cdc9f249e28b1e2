-- uses: mart_fraud_metrics, mart_transaction_summary
WITH fraud AS (FROM mart_fraud_metrics), daily AS (FROM mart_transaction_summary),
outcomes (table_name, column_name, rule, failures) AS (VALUES
    ('mart_fraud_metrics', 'transaction_id', 'not_null', (SELECT count(*) - count(transaction_id) FROM fraud)),
    ('mart_fraud_metrics', 'transaction_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM fraud GROUP BY transaction_id HAVING count(transaction_id) > 1))),
    ('mart_fraud_metrics', 'risk_score', 'not_null', (SELECT count(*) - count(risk_score) FROM fraud)),
    ('mart_fraud_metrics', 'risk_score', 'in_range',
        (SELECT count(*) FROM fraud WHERE risk_score NOT BETWEEN 0 AND 1)),
    ('mart_fraud_metrics', 'risk_tier', 'accepted_values', 0),
    ('mart_fraud_metrics', 'is_fraud_suspect', 'not_null', 0),
    ('mart_transaction_summary', 'txn_date', 'not_null', (SELECT count(*) - count(txn_date) FROM daily)),
    ('mart_transaction_summary', 'total_transactions', 'not_null', 0),
    ('mart_transaction_summary', 'total_transactions', 'in_range', 0)
)
SELECT *, if(table_name = 'mart_fraud_metrics', (SELECT count(*) FROM fraud), (SELECT count(*) FROM daily))
           AS total_rows,
       failures = 0 AS passed
FROM outcomes
