-- uses: live_transactions
SELECT account_id, count(*) AS total_transactions, sum(amount)::DECIMAL(25, 2) AS total_volume,
       (round(sum(risk_score * 1000) / count(risk_score)) / 1000)::DECIMAL(4, 3) AS avg_risk_score,
       count(*) FILTER (lower(t.status) = 'flagged') AS flagged_count,
       (round(10000 * flagged_count / count(*)) / 100)::DECIMAL(5, 2) AS fraud_velocity_pct,
       max(txn_timestamp) AS last_transaction_at,
       if(avg_risk_score >= 0.7, 'high_risk', if(avg_risk_score >= 0.4, 'medium_risk', 'low_risk'))
           AS account_risk_tier,
       account_type, a.status AS account_status
FROM live_transactions t JOIN bank_accounts a USING (account_id)
WHERE amount < 1000000
GROUP BY account_id, account_type, a.status
