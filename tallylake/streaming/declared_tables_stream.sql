-- uses: source_fields
WITH declared AS (
    SELECT 'transactions' AS table_name, column_name, column_type FROM (DESCRIBE bank_transactions)
    UNION ALL SELECT 'transactions', 'batch_ref', 'BIGINT'
    UNION ALL SELECT 'accounts', column_name, column_type FROM (DESCRIBE bank_accounts)
    UNION ALL SELECT 'payments', column_name, column_type FROM (DESCRIBE bank_payments)
    UNION ALL SELECT 'fraud_flags', column_name, column_type FROM (DESCRIBE fraud_flags)
), counted AS (
    SELECT table_name, column_name, count(field_name) AS present, count(value_type) AS sent,
           count(CASE column_type
               WHEN 'BIGINT' THEN id::VARCHAR
               WHEN 'VARCHAR' THEN text
               WHEN 'BOOLEAN' THEN truth::VARCHAR
               WHEN 'TIMESTAMP' THEN instant::VARCHAR
               WHEN 'DECIMAL(15,2)' THEN TRY_CAST(number AS DECIMAL(15, 2))::VARCHAR
               WHEN 'DECIMAL(10,2)' THEN TRY_CAST(number AS DECIMAL(10, 2))::VARCHAR
               WHEN 'DECIMAL(4,3)' THEN TRY_CAST(number AS DECIMAL(4, 3))::VARCHAR END) AS accepted,
           (SELECT count(*) FROM source_messages AS m
            WHERE m.reason IS NULL AND m.topic = 'bank.public.' || table_name) AS row_count
    FROM declared LEFT JOIN source_fields ON topic = 'bank.public.' || table_name AND field_name = column_name
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, row_count, accepted + defaulted_count AS filled_count, defaulted_count,
       sent - accepted AS rejected_count
FROM (SELECT *, if(column_name = 'txn_channel', row_count - present, 0) AS defaulted_count FROM counted)
