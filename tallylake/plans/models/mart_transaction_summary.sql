-- uses: mart_fraud_metrics
SELECT txn_date, txn_type, category, account_type, count(*) AS total_transactions,
       sum(amount)::DECIMAL(25, 2) AS total_volume, sum(amount)::DOUBLE / count(*) AS avg_transaction_amount,
       max(amount) AS max_transaction_amount,
       count(*) FILTER (m.status = 'completed') AS completed_count,
       count(*) FILTER (m.status = 'failed') AS failed_count,
       count(*) FILTER (m.status = 'flagged') AS flagged_count,
       count(*) FILTER (is_international) AS international_count,
       (round(10000 * failed_count / count(*)) / 100)::DECIMAL(5, 2) AS failure_rate_pct,
       (round(10000 * flagged_count / count(*)) / 100)::DECIMAL(5, 2) AS fraud_rate_pct,
       (round(sum(risk_score * 1000) / count(risk_score)) / 1000)::DECIMAL(4, 3) AS avg_risk_score,
       count(*) FILTER (risk_tier = 'critical') AS critical_risk_count,
       count(*) FILTER (risk_tier = 'high') AS high_risk_count
FROM mart_fraud_metrics m LEFT JOIN bank_accounts USING (account_id)
GROUP BY txn_date, txn_type, category, account_type
