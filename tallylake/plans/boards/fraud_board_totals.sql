-- uses: ranged_transactions
SELECT time_range, count(created_at) AS total_transactions,
       count(*) FILTER (status = 'flagged') AS flagged_transactions,
       if(flagged_transactions >= 20, 'red', if(flagged_transactions >= 5, 'orange', 'green')) AS flagged_band,
       (round(10000 * flagged_transactions / count(*)) / 100)::DECIMAL(5, 2) AS fraud_rate_pct,
       coalesce(round(sum(risk_score * 1000) / count(risk_score)) / 1000, 0)::DECIMAL(4, 3) AS avg_risk_score
FROM (VALUES ('last_hour'), ('all_time')) ranges (time_range) LEFT JOIN ranged_transactions USING (time_range)
GROUP BY time_range
