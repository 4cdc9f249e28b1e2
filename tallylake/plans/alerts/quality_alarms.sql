SELECT count(*) FILTER (created_at > TIMESTAMP '2025-03-14 17:59:00') AS recent_count, count(*) AS window_count,
       100 * (count(*) - count(risk_score)) / greatest(count(*), 1) AS null_rate_pct,
       recent_count = 0 AS no_data_alarm, null_rate_pct > 10 AS null_rate_alarm
FROM bank_transactions
WHERE created_at > TIMESTAMP '2025-03-14 17:55:00'
