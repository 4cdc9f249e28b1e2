-- uses: live_transactions
SELECT account_id, count(*) AS total_txns, sum(risk_score)::DOUBLE / count(*) AS avg_risk_score,
       max(txn_timestamp) AS last_txn
FROM live_transactions
GROUP BY ALL
