WITH taken AS (
    SELECT *, EXISTS (FROM fraud_flags f WHERE f.transaction_id = t.transaction_id) AS is_confirmed
    FROM bank_transactions t
    WHERE transaction_id IS NOT NULL AND created_at IS NOT NULL
      AND account_id IN (SELECT account_id FROM bank_accounts)
), counts AS (
    SELECT risk_threshold, count(account_id) AS alert_count, count(DISTINCT account_id) AS account_count,
           count(*) FILTER (is_confirmed) AS confirmed_count
    FROM (SELECT (range * 0.01)::DECIMAL(3, 2) AS risk_threshold FROM range(50, 101))
    LEFT JOIN taken
        ON risk_score >= risk_threshold OR (amount >= 5000 AND risk_score >= 0.6) OR status = 'flagged'
    GROUP BY risk_threshold
)
SELECT *, (round(10000 * confirmed_count / nullif(alert_count, 0)) / 100)::DECIMAL(5, 2) AS precision_pct,
       (round(10000 * confirmed_count / (SELECT nullif(count_if(is_confirmed), 0) FROM taken)) / 100)
           ::DECIMAL(5, 2) AS recall_pct
FROM counts
