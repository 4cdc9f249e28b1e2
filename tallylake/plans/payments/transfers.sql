-- The payments that moved money between two accounts.
SELECT * FROM bank_payments WHERE status = 'completed' AND amount > 0 AND from_account <> to_account
