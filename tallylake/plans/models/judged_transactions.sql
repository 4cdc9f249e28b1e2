-- Staged transactions with the names of the suspect rules that each one meets.
-- uses: stg_transactions
SELECT *, list_distinct([
           if(status = 'flagged', 'flagged_status', NULL),
           if(risk_score >= 0.9, 'critical_score', NULL),
           if(is_international AND amount > 3000, 'international_amount', NULL),
           if(amount >= 5000 AND txn_hour NOT BETWEEN 6 AND 22, 'large_after_hours', NULL),
           if(is_international AND risk_score >= 0.7, 'international_score', NULL)]) AS rules_met
FROM stg_transactions
