-- The exported rows that raise an alert, with their holder's name.
SELECT transaction_id, account_id, full_name, txn_type, amount, merchant, t.status, risk_score,
       is_international, location_city, location_country, device_type, t.created_at
FROM bank_transactions t JOIN bank_accounts USING (account_id)
WHERE transaction_id IS NOT NULL AND t.created_at IS NOT NULL
  AND (risk_score >= if(amount >= 5000, 0.6, 0.85) OR t.status = 'flagged')
