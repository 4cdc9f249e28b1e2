-- uses: judged_transactions, valid_transactions
WITH hits AS (
    SELECT unnest(list_append(rules_met, 'any_rule')) AS rule, len(rules_met) = 1 AS is_sole,
           EXISTS (FROM fraud_flags f WHERE f.transaction_id = t.transaction_id) AS is_confirmed
    FROM judged_transactions t
    WHERE len(rules_met) > 0
), counts AS (
    SELECT rule, count(is_sole) AS hits, count(*) FILTER (is_confirmed) AS confirmed_hits,
           count(*) FILTER (is_sole) AS sole_hits
    FROM (VALUES ('flagged_status'), ('critical_score'), ('international_amount'), ('large_after_hours'),
                 ('international_score'), ('any_rule')) rules (rule)
    LEFT JOIN hits USING (rule)
    GROUP BY rule
)
SELECT *, (round(10000 * confirmed_hits / nullif(hits, 0)) / 100)::DECIMAL(5, 2) AS precision_pct,
       (round(10000 * confirmed_hits / (SELECT nullif(count_if(is_confirmed), 0) FROM valid_transactions)) / 100)
           ::DECIMAL(5, 2) AS recall_pct
FROM counts
