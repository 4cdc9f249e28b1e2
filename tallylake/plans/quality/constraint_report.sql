-- uses: table_sizes
WITH t AS (FROM bank_transactions), a AS (FROM bank_accounts), p AS (FROM bank_payments),
outcomes (table_name, column_name, rule, failures) AS (VALUES
    ('bank_accounts', 'account_type', 'accepted_values',
        (SELECT count(*) FROM a WHERE account_type NOT IN ('checking', 'savings', 'credit', 'investment'))),
    ('bank_accounts', 'status', 'accepted_values',
        (SELECT count(*) FROM a WHERE status NOT IN ('active', 'frozen', 'closed', 'pending'))),
    ('bank_accounts', 'email', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM a GROUP BY email HAVING count(email) > 1))),
    ('bank_transactions', 'txn_type', 'accepted_values',
        (SELECT count(*) FROM t
         WHERE txn_type NOT IN ('deposit', 'withdrawal', 'payment', 'transfer', 'refund', 'fee'))),
    ('bank_transactions', 'status', 'accepted_values',
        (SELECT count(*) FROM t WHERE status NOT IN ('pending', 'completed', 'failed', 'flagged', 'reversed'))),
    ('bank_transactions', 'amount', 'positive', (SELECT count(*) FROM t WHERE amount <= 0)),
    ('bank_transactions', 'risk_score', 'in_range', (SELECT count(*) FROM t WHERE risk_score NOT BETWEEN 0 AND 1)),
    ('bank_payments', 'payment_method', 'accepted_values',
        (SELECT count(*) FROM p WHERE payment_method NOT IN ('ACH', 'wire', 'card', 'peer', 'crypto'))),
    ('bank_payments', 'status', 'accepted_values',
        (SELECT count(*) FROM p
         WHERE status NOT IN ('initiated', 'processing', 'completed', 'failed', 'reversed'))),
    ('bank_payments', 'amount', 'positive', (SELECT count(*) FROM p WHERE amount <= 0)),
    ('bank_payments', 'reference_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM p GROUP BY reference_id HAVING count(reference_id) > 1)))
)
SELECT *, failures = 0 AS passed FROM outcomes JOIN table_sizes USING (table_name)
