-- uses: transaction_messages
SELECT * EXCLUDE (device_fingerprint, txn_channel, exact_amount, exact_score, txn_timestamp),
       txn_timestamp::DATE AS event_date
FROM transaction_messages
