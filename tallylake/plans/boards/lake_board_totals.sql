-- uses: silver_backfill
SELECT time_range, count(txn_timestamp) AS total_transactions,
       count(*) FILTER (status = 'flagged') AS flagged_transactions,
       if(flagged_transactions >= 20, 'red', if(flagged_transactions >= 5, 'orange', 'green')) AS flagged_band,
       (round(10000 * flagged_transactions / count(*)) / 100)::DECIMAL(5, 2) AS fraud_rate_pct,
       coalesce(round(sum(risk_score * 1000) / count(risk_score)) / 1000, 0)::DECIMAL(4, 3) AS avg_risk_score
FROM (VALUES ('last_hour', TIMESTAMP '2025-03-12 23:00:00'), ('all_time', TIMESTAMP '-infinity'))
    ranges (time_range, start)
LEFT JOIN silver_backfill ON txn_timestamp BETWEEN start AND TIMESTAMP '2025-03-13'
GROUP BY time_range
