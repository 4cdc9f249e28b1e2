-- The number of rows in each tested source table.
SELECT 'bank_accounts' AS table_name, count(*) AS total_rows FROM bank_accounts
UNION ALL SELECT 'bank_transactions', count(*) FROM bank_transactions
UNION ALL SELECT 'bank_payments', count(*) FROM bank_payments
