SELECT DISTINCT * EXCLUDE (device_fingerprint, txn_channel) REPLACE (
           amount::DOUBLE AS amount,
           risk_score::DOUBLE AS risk_score,
           strftime(t.created_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS created_at),
       'r' AS __op, 1741975200000 AS __source_ts_ms, t.created_at::DATE AS event_date
FROM bank_transactions t
WHERE transaction_id IS NOT NULL
