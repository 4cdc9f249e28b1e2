-- The usable transaction messages as typed bronze rows.
-- uses: image_fields
SELECT msg_partition, msg_offset, row_key AS transaction_id,
       max(id) FILTER (field_name = 'account_id') AS account_id,
       max(text) FILTER (field_name = 'txn_type') AS txn_type,
       max(number) FILTER (field_name = 'amount')::DOUBLE AS amount,
       max(text) FILTER (field_name = 'merchant') AS merchant,
       max(text) FILTER (field_name = 'merchant_category') AS merchant_category,
       max(text) FILTER (field_name = 'category') AS category,
       max(text) FILTER (field_name = 'status') AS status,
       max(number) FILTER (field_name = 'risk_score')::DOUBLE AS risk_score,
       max(text) FILTER (field_name = 'ip_address') AS ip_address,
       max(text) FILTER (field_name = 'device_type') AS device_type,
       max(text) FILTER (field_name = 'location_city') AS location_city,
       max(text) FILTER (field_name = 'location_country') AS location_country,
       max(truth) FILTER (field_name = 'is_international') AS is_international,
       max(text) FILTER (field_name = 'created_at') AS created_at,
       op AS __op, source_ts_ms AS __source_ts_ms,
       max(text) FILTER (field_name = 'device_fingerprint') AS device_fingerprint,
       if(bool_or(field_name = 'txn_channel'), max(text) FILTER (field_name = 'txn_channel'), 'app')
           AS txn_channel,
       TRY_CAST(max(number) FILTER (field_name = 'amount') AS DECIMAL(15, 2)) AS exact_amount,
       TRY_CAST(max(number) FILTER (field_name = 'risk_score') AS DECIMAL(4, 3)) AS exact_score,
       max(instant) FILTER (field_name = 'created_at') AS txn_timestamp
FROM image_fields
WHERE topic = 'bank.public.transactions'
GROUP BY msg_partition, msg_offset, row_key, op, source_ts_ms
