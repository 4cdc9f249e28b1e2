-- The row fields of the topics that are captured by default.
-- uses: opened_messages, source_fields
SELECT * FROM source_fields WHERE topic <> 'bank.public.fraud_flags'
