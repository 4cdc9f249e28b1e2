-- The messages of the topics that are captured by default.
-- uses: source_messages
SELECT * FROM source_messages WHERE topic <> 'bank.public.fraud_flags'
