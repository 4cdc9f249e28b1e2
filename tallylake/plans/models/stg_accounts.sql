SELECT * REPLACE (coalesce(credit_limit, 0) AS credit_limit) FROM bank_accounts WHERE account_id IS NOT NULL
