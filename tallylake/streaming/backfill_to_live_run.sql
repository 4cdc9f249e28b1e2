-- uses: caught_up_latest
WITH live AS (
    SELECT *, date_trunc('minute', txn_timestamp) AS minute_window, coalesce(exact_score, 0) AS score
    FROM caught_up_latest
    WHERE __op <> 'd' AND txn_timestamp IS NOT NULL AND exact_amount > 0
)
SELECT gold_table, minute_window, label, account_id, txn_count, total_amount::DECIMAL(25, 2) AS total_amount,
       score_sum::DOUBLE / txn_count AS avg_risk_score, flagged_count,
       (round(10000 * flagged_count / txn_count) / 100)::DECIMAL(5, 2) AS fraud_rate_pct, last_txn
FROM (
    SELECT 'fraud_summary' AS gold_table, minute_window,
           CASE WHEN score >= 0.9 THEN 'critical' WHEN score >= 0.7 THEN 'high'
                WHEN score >= 0.4 THEN 'medium' ELSE 'low' END AS label,
           count(*) AS txn_count, sum(exact_amount) AS total_amount, sum(score) AS score_sum,
           count(*) FILTER (status = 'flagged') AS flagged_count
    FROM live GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'volume_by_minute' AS gold_table, minute_window, txn_type AS label,
           count(*) AS txn_count, sum(exact_amount) AS total_amount
    FROM live GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'account_risk_profile' AS gold_table, account_id,
           count(*) AS txn_count, sum(score) AS score_sum, max(txn_timestamp) AS last_txn
    FROM live GROUP BY ALL
)
