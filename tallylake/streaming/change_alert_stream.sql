-- uses: typed_changes
SELECT transaction_id, account_id, full_name, __op, exact_amount AS amount, exact_score AS risk_score, c.status,
       ingested_at AS alerted_at
FROM typed_changes c JOIN bank_accounts USING (account_id)
WHERE is_valid AND __op <> 'd' AND (exact_score >= if(exact_amount >= 5000, 0.6, 0.85) OR c.status = 'flagged')
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, msg_offset, msg_partition) = 1
