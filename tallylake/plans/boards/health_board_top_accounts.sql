-- uses: ranged_transactions
SELECT time_range, account_id, full_name, account_type, a.status, count(*) AS total_txns,
       (round(sum(risk_score * 1000) / count(risk_score)) / 1000)::DECIMAL(4, 3) AS avg_risk_score,
       count(*) FILTER (t.status = 'flagged') AS flagged_txns, sum(amount)::DECIMAL(25, 2) AS total_volume
FROM ranged_transactions t JOIN bank_accounts a USING (account_id)
WHERE time_range IN ('last_30_minutes', 'all_time')
GROUP BY time_range, account_id, full_name, account_type, a.status
QUALIFY row_number() OVER (PARTITION BY time_range ORDER BY avg_risk_score DESC NULLS LAST, account_id) <= 10
