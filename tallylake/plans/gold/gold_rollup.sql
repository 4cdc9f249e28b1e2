-- uses: live_transactions
WITH tiers AS (
    SELECT * REPLACE (unnest([risk_tier, 'all']) AS risk_tier) FROM live_transactions
), periods AS (
    SELECT 'hour' AS grain, date_trunc('hour', txn_timestamp) AS period_start, * FROM tiers
    UNION ALL SELECT 'day', txn_date::TIMESTAMP, * FROM tiers
    UNION ALL SELECT 'total', NULL, * FROM tiers
)
SELECT grain, period_start, risk_tier, count(*) AS transaction_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount, sum(risk_score)::DOUBLE / count(*) AS avg_risk_score,
       count(*) FILTER (status = 'flagged') AS flagged_count,
       (round(10000 * flagged_count / transaction_count) / 100)::DECIMAL(5, 2) AS fraud_rate_pct
FROM periods
GROUP BY grain, period_start, risk_tier
