SELECT date_trunc('minute', created_at) AS minute_start, count(*) AS total_transactions,
       count(*) FILTER (status = 'flagged') AS flagged_transactions,
       (round(sum(risk_score * 1000) / count(risk_score)) / 1000)::DECIMAL(4, 3) AS avg_risk_score
FROM bank_transactions
WHERE created_at IS NOT NULL
GROUP BY minute_start
ORDER BY minute_start
