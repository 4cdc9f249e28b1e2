-- uses: status_records
SELECT transaction_id, t.account_id, amount, status, created_at, account_status, status_as_of
FROM bank_transactions t
ASOF JOIN status_records r ON t.account_id = r.account_id AND created_at >= status_as_of
WHERE account_status IN ('frozen', 'closed', 'deleted')
