WITH open_flags AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, transaction_id) = 1 AS is_first,
           (SELECT max(amount) FROM bank_transactions t WHERE t.transaction_id = f.transaction_id) AS amount
    FROM fraud_flags f
    WHERE NOT coalesce(reviewed, false)
)
SELECT account_id, count(*) AS open_flags, count(DISTINCT transaction_id) AS flagged_transactions,
       max(risk_score) AS max_risk_score, min(f.created_at) AS oldest_flag_at,
       sum(if(is_first AND amount > 0, amount, 0))::DECIMAL(25, 2) AS exposure, status AS account_status
FROM open_flags f LEFT JOIN bank_accounts USING (account_id)
GROUP BY account_id, status
