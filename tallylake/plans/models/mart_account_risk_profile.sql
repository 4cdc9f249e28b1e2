-- uses: mart_fraud_metrics
SELECT account_id, count(*) AS total_transactions,
       (round(sum(risk_score * 1000) / count(risk_score)) / 1000)::DECIMAL(4, 3) AS avg_risk_score,
       max(risk_score) AS max_risk_score, sum(amount)::DECIMAL(25, 2) AS total_volume,
       (round(sum(amount * 100) / count(*)) / 100)::DECIMAL(15, 2) AS avg_txn_amount,
       count(*) FILTER (m.status = 'flagged') AS flagged_count,
       count(*) FILTER (m.status = 'failed') AS failed_count,
       count(*) FILTER (is_international) AS international_count,
       count(*) FILTER (risk_tier = 'critical') AS critical_risk_count,
       count(*) FILTER (risk_tier = 'high') AS high_risk_count,
       count(*) FILTER (is_after_hours) AS after_hours_count,
       max(txn_timestamp) AS last_transaction_at, min(txn_timestamp) AS first_transaction_at,
       if(avg_risk_score >= 0.7, 'high_risk', if(avg_risk_score >= 0.4, 'medium_risk', 'low_risk'))
           AS account_risk_tier,
       (round(10000 * flagged_count / count(*)) / 100)::DECIMAL(5, 2) AS fraud_velocity_pct,
       (round(10000 * international_count / count(*)) / 100)::DECIMAL(5, 2) AS international_pct,
       full_name, email, account_type, a.status AS account_status, balance AS current_balance
FROM mart_fraud_metrics m JOIN bank_accounts a USING (account_id)
GROUP BY account_id, full_name, email, account_type, a.status, balance
