-- uses: silver_backfill
WITH aged AS (
    SELECT *, row_number() OVER (ORDER BY txn_timestamp DESC, transaction_id DESC) <= 1000 AS is_recent
    FROM silver_backfill
)
SELECT risk_tier, count(*) AS total_count, count(*) FILTER (is_recent) AS recent_count,
       (SELECT count(*) FILTER (amount >= 5000) / count(*) FROM aged) AS total_large_ratio,
       (SELECT count(*) FILTER (amount >= 5000) / count(*) FROM aged WHERE is_recent) AS recent_large_ratio
FROM aged
GROUP BY risk_tier
