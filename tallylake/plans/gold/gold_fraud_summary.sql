-- uses: live_transactions
SELECT minute_window, risk_tier, count(*) AS transaction_count, sum(amount)::DECIMAL(25, 2) AS total_amount,
       sum(risk_score)::DOUBLE / count(*) AS avg_risk_score,
       count(*) FILTER (status = 'flagged') AS flagged_count,
       (round(10000 * flagged_count / transaction_count) / 100)::DECIMAL(5, 2) AS fraud_rate_pct
FROM live_transactions
GROUP BY minute_window, risk_tier
