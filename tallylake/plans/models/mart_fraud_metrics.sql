-- uses: judged_transactions
SELECT * EXCLUDE (day_of_week, rules_met),
       CASE WHEN risk_score >= 0.9 THEN 'critical' WHEN risk_score >= 0.7 THEN 'high'
            WHEN risk_score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_tier,
       amount >= 5000 AS is_large_transaction, txn_hour NOT BETWEEN 6 AND 22 AS is_after_hours,
       len(rules_met) > 0 AS is_fraud_suspect
FROM judged_transactions
