SELECT transaction_id, account_id, ip_address,
       coalesce(t.device_fingerprint, md5(ip_address)) AS device_fingerprint,
       t.device_fingerprint IS NULL AND ip_address IS NOT NULL AS was_filled
FROM bank_transactions t
