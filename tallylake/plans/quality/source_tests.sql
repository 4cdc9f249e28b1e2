-- uses: table_sizes
WITH t AS (FROM bank_transactions), a AS (FROM bank_accounts),
outcomes (table_name, column_name, rule, failures) AS (VALUES
    ('bank_transactions', 'transaction_id', 'not_null', (SELECT count(*) - count(transaction_id) FROM t)),
    ('bank_transactions', 'transaction_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM t GROUP BY transaction_id HAVING count(transaction_id) > 1))),
    ('bank_transactions', 'account_id', 'not_null', (SELECT count(*) - count(account_id) FROM t)),
    ('bank_transactions', 'account_id', 'relationships',
        (SELECT count(account_id) FROM t ANTI JOIN a USING (account_id))),
    ('bank_transactions', 'amount', 'not_null', (SELECT count(*) - count(amount) FROM t)),
    ('bank_transactions', 'risk_score', 'not_null', (SELECT count(*) - count(risk_score) FROM t)),
    ('bank_transactions', 'risk_score', 'in_range', (SELECT count(*) FROM t WHERE risk_score NOT BETWEEN 0 AND 1)),
    ('bank_transactions', 'status', 'accepted_values',
        (SELECT count(*) FROM t WHERE status NOT IN ('pending', 'completed', 'failed', 'flagged', 'reversed'))),
    ('bank_accounts', 'account_id', 'not_null', (SELECT count(*) - count(account_id) FROM a)),
    ('bank_accounts', 'account_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM a GROUP BY account_id HAVING count(account_id) > 1))),
    ('bank_accounts', 'status', 'accepted_values',
        (SELECT count(*) FROM a WHERE status NOT IN ('active', 'frozen', 'closed', 'pending')))
)
SELECT *, failures = 0 AS passed FROM outcomes JOIN table_sizes USING (table_name)
